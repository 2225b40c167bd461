"""Tests for exact CRF inference and language identification on held-out and code-switched text."""

from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from orderstrata.llm import queries
from orderstrata.llm.crf import forward_backward
from orderstrata.llm.language import (
    fit_languages,
    filter_by_language_score,
    with_language,
)
from orderstrata.llm.texts import Texts
from tests.llm.builders import (
    collect_by_id,
    documents,
    make_random_text,
    read_column_by_key,
)

# Alphabets of synthetic languages that share their vowels and the word "oa".
LETTERS = {"north": "aoktrs", "south": "aolmné", "west": "aobdgж"}


def generate_language_text(lang: str, seed: int, n_words: int) -> str:
    return make_random_text(seed, n_words, LETTERS[lang])


@pytest.fixture(scope="module")
def model(spark):
    langs = [*LETTERS] * 30
    texts = [
        f"{generate_language_text(lang, seed, 20)} oa {generate_language_text(lang, -seed, 20)}"
        for seed, lang in enumerate(langs)
    ]
    docs = documents(spark, [*texts, "unlabelled", None], lang=[*langs, None, "mute"])
    return fit_languages(docs)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = [2, 5, 1, 5, 3]
    scores = rng.normal(size=(3, sum(lengths)))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(np.cumsum([0, *lengths])):
        positions = np.arange(start, end)
        paths = np.array([*product(range(3), repeat=end - start)])
        path_scores = scores[paths, positions].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum(), strict=True
        ):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions, np.array(lengths))
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_self_transitions_score_highest(model):
    assert model.languages == sorted(LETTERS)
    assert model.chain.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_code_switched_text_is_segmented_at_language_boundaries(model):
    langs = ["south", "west", "north", "south"]
    segments = [
        f"{generate_language_text(lang, 500, 4)} oa {generate_language_text(lang, 501, 4)}".upper()
        for lang in langs
    ]
    text = ", ".join(segments)
    _, prediction = model.label(Texts.of(["éé before", text])).to_pylist()
    spans = [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["lang_spans"]
    ]
    assert spans == list(zip(langs, segments, strict=True))
    assert (prediction["lang_pred"], prediction["lang_score"]) == (
        "south",
        pytest.approx(0.5, abs=0.02),
    )


def test_long_line_is_scored_without_truncation(model):
    text = f"{generate_language_text('north', 1, 2_000)} {generate_language_text('west', 2, 6_000)}"
    (prediction,) = model.label(Texts.of([text])).to_pylist()
    assert (prediction["lang_pred"], prediction["lang_score"]) == (
        "west",
        pytest.approx(0.75, abs=0.01),
    )


def test_low_confidence_texts_are_filtered_out(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 7, 10) for lang in LETTERS)
    docs = documents(
        spark,
        [None, "", "12 + 3", "́", mixed_text, generate_language_text("west", 8, 3)],
    )
    predictions = collect_by_id(with_language(docs, model))
    assert [
        (predictions[doc_id].lang_pred, predictions[doc_id].lang_score)
        for doc_id in range(4)
    ] == [("und", 0.0)] * 4
    assert filter_by_language_score(docs, model).collect() == docs.collect()[5:]


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = documents(spark, ["some words", "42"], lang=[None, None])
    model = fit_languages(docs)
    assert [row.lang_pred for row in with_language(docs, model).collect()] == [
        "und",
        "und",
    ]
    assert [row.text for row in filter_by_language_score(docs, model).collect()] == [
        "some words"
    ]


def test_document_languages_query_is_accurate_on_held_out_documents(spark, corpus):
    langs = read_column_by_key(corpus, "documents", "lang")
    predictions = collect_by_id(queries.document_languages(spark, corpus))
    held_out_ids = [doc_id for doc_id in langs if crc32(str(doc_id).encode()) % 4 == 2]
    assert sorted(doc_id for doc_id in langs if predictions[doc_id].held_out) == sorted(
        held_out_ids
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == langs[doc_id] for doc_id in held_out_ids]
        )
        >= 0.98
    )
