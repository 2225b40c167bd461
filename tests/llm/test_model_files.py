"""Tests that models give the same results after a save/load round trip. All texts are synthetic."""

import pytest

from orderstrata.llm.html_text import Weights
from orderstrata.llm.language import LanguageModel, fit_languages
from orderstrata.llm.model_files import load_model, save_model
from orderstrata.llm.texts import Texts
from orderstrata.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_random_text


def save_and_reload(spark, model, model_dir):
    save_model(spark, model, str(model_dir))
    return load_model(spark, type(model), str(model_dir))


@pytest.mark.parametrize(
    "langs", [["ab", "xy"], [None, None]], ids=["trained", "untrained"]
)
def test_language_model_round_trip(spark, tmp_path, langs):
    texts = [make_random_text(1, 200, "abcdé"), make_random_text(2, 200, "vwxyz")]
    model = fit_languages(documents(spark, texts, lang=langs))
    eval_texts = Texts.of([*texts, " ".join(texts), *EDGE_CASE_TEXTS])
    assert save_and_reload(spark, model, tmp_path).label(eval_texts) == model.label(
        eval_texts
    )


def test_toxicity_model_round_trip(spark, tmp_path):
    texts = [
        make_random_text(seed, 20) + " vile stupid idiot" * (seed % 4 == 0)
        for seed in range(40)
    ]
    model = fit_toxicity(documents(spark, texts))
    eval_texts = Texts.of(texts + EDGE_CASE_TEXTS)
    loaded = save_and_reload(spark, model, tmp_path)
    assert loaded.voters == model.voters and len(loaded.classifier.terms) > 0
    assert loaded.classifier.score(eval_texts) == model.classifier.score(eval_texts)
    assert (loaded.label_model.pairs == model.label_model.pairs).all()


def test_load_model_returns_latest_complete_version(spark, tmp_path):
    older, newer = (
        Weights({("word", "content", "link"): weight}) for weight in (0.3, 0.4)
    )
    save_model(spark, older, str(tmp_path))
    (tmp_path / "99991231-broken-off").mkdir()
    assert save_and_reload(spark, newer, tmp_path) == newer


def test_load_model_raises_on_missing_model_or_type_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, LanguageModel, str(tmp_path))
    save_model(spark, Weights(), str(tmp_path))
    with pytest.raises(ValueError, match="holds a Weights"):
        load_model(spark, ToxicityModel, str(tmp_path))
