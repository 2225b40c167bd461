"""Tests for label model parameter recovery and toxicity classification on held-out documents.

The insults in these texts, including the word "grobnik", are synthetic test data.
"""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderstrata.llm import queries
from orderstrata.llm.label_model import fit_label_model
from orderstrata.llm.lexicons import learn_lexicons
from orderstrata.llm.texts import Texts
from orderstrata.llm.toxicity import (
    PATTERNS,
    WORD_LISTS,
    Voters,
    fit_toxicity,
    with_toxicity,
)
from tests.llm.builders import (
    collect_by_id,
    documents,
    make_random_text,
    read_column_by_key,
)

NON_TOXIC_WORDS = make_random_text(0, 300).split()


def generate_non_toxic_text(seed: int) -> str:
    return " ".join(random.Random(seed).choices(NON_TOXIC_WORDS, k=40))


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.random(50_000) < 0.2
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.65])
    votes = labels[:, None] ^ (rng.random((50_000, 5)) > accuracies)
    # Add three voters highly correlated with the least accurate one, to skew a majority vote.
    votes = np.hstack([votes, votes[:, [4]] ^ (rng.random((50_000, 3)) < 0.02)]).astype(
        int
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    unknown_labels = np.full(len(patterns), np.nan)
    model = fit_label_model(patterns, counts, unknown_labels, patterns.mean(axis=1))
    assert model.prior[1] == pytest.approx(0.2, abs=0.02)
    assert model.accuracies[:5] == pytest.approx(accuracies, abs=0.02)
    assert all({4, voter} in map(set, enumerate(model.parents)) for voter in (5, 6, 7))
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 4]) < 0.05
    assert np.mean((model.posterior(votes) > 0.5) == labels) > 0.97
    assert np.mean((votes.mean(axis=1) > 0.5) == labels) < 0.85


@pytest.mark.parametrize(
    ("text", "fired"),
    [
        ("What an IDIOTIC plan", {"insults"}),
        ("idiot, idiot", {"insults", "repeatedly"}),
        ("You're such a bore, shut up", {"name_calling", "dismissal"}),
        ("Watch your back, you little s**t", {"threat", "masked_word"}),
        ("STOP IT NOW!!!", {"shouting", "outburst"}),
        ("A skilled, foolproof classic", set()),
        (None, set()),
    ],
)
def test_voters_fire_on_matching_text(text, fired):
    voters = Voters(WORD_LISTS, PATTERNS)
    (votes,) = voters.unpack(voters.vote(Texts.of([text])).to_numpy())
    assert {
        name for name, vote in zip(voters.names, votes, strict=True) if vote
    } == fired


def test_duplicate_texts_do_not_dominate_lexicon():
    toxic_texts = [f"{generate_non_toxic_text(n)} grobnik" for n in range(20)] + [
        f"{make_random_text(1, 80)} grobnik"
    ] * 15
    examples = pa.array(
        toxic_texts + [generate_non_toxic_text(n) for n in range(100, 400)]
    )
    words, *_ = learn_lexicons(
        examples, (np.arange(335) < 35).astype(float), nominees=2
    )
    assert "grobnik" in words and len(words) == 2


def test_classifier_learns_word_not_covered_by_voters(spark):
    insults = [
        "pathetic idiot, grobnik",
        "stupid scum grobnik",
        "worthless trash, you moron",
    ]
    texts = [
        f"{generate_non_toxic_text(n)} {insults[n % 3] if n < 90 else ''}"
        for n in range(900)
    ]
    model = fit_toxicity(documents(spark, texts))
    padded_text = f"{' '.join(NON_TOXIC_WORDS * 300)} {insults[2]}"
    eval_texts = [
        padded_text,
        "grobnik " * 20,
        generate_non_toxic_text(1_000),
        "",
        None,
    ]
    scores = [
        row.toxicity
        for row in with_toxicity(documents(spark, eval_texts), model).collect()
    ]
    assert min(scores[:2]) > 0.5 and scores[2] < 0.1
    assert scores[3] == scores[4] == min(scores)


def test_toxicity_query_is_accurate_without_label_leakage(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.1"
    labels = read_column_by_key(source_dir, "labels", "toxic")
    held_out_ids = {doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 5 == 0}
    # Flip the held-out labels so that any leakage into training would degrade the scores.
    flipped = [
        is_toxic ^ (doc_id in held_out_ids) for doc_id, is_toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": [*labels], "toxic": flipped}), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")

    results = collect_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(0 <= row.score <= 1 for row in results.values())
    assert all(row.predicted == (row.score >= 0.5) for row in results.values())
    assert {doc_id for doc_id in labels if results[doc_id].held_out} == held_out_ids
    toxic_ids = {doc_id for doc_id in held_out_ids if labels[doc_id]}
    flagged_ids = {doc_id for doc_id in held_out_ids if results[doc_id].predicted}
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids))
