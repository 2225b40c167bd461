"""Extract the main text of a web page as its highest-scoring contiguous span of tokens.

Words score positive and tags negative, so the best span has a lot of text and little markup
(Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation",
2009). The weight of each kind of word and tag is learned from labelled pages. A single linear scan
then finds the span, and any boilerplate inside it, such as ads, is removed.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderstrata.llm import samples
from orderstrata.llm.documents import with_struct_fields
from orderstrata.llm.markup import Page, Token
from orderstrata.llm.texts import Texts
from orderstrata.llm.workers import apply_text_udf

# Initial weight magnitudes for words and tags, by role.
WORD_WEIGHTS = {
    "paragraph": 1,
    "heading": 1,
    "list": 0.7,
    "table": 0.7,
    "box": 0.7,
    "link": 0.2,
}
TAG_WEIGHTS = {
    "inline": 0.02,
    "paragraph": 0.1,
    "heading": 0.1,
    "list": 0.3,
    "table": 1,
    "box": 5,
}
# Multipliers for the initial weights, by kind and zone. The "furniture" zone is boilerplate.
ZONE_FACTORS = {
    ("word", "furniture"): 0.001,
    ("tag", "content"): 0.02,
    ("tag", "edge"): 10.0,
}

EPOCHS = 5
LEARNING_RATE = 0.05


class Weights(dict):
    """Score per word or tag, keyed by feature. Missing features default to their initial weight."""

    def __missing__(self, feature: tuple[str, str, str]) -> float:
        kind, zone, role = feature
        weight = WORD_WEIGHTS[role] if kind == "word" else -TAG_WEIGHTS[role]
        self[feature] = weight * ZONE_FACTORS.get((kind, zone), 1.0)
        return self[feature]

    def best_region(self, tokens: Sequence[Token]) -> Sequence[Token]:
        """Return the contiguous span of tokens with the highest total score."""
        return tokens[
            max_sum_subarray(self[token.feature] * token.amount for token in tokens)
        ]


def max_sum_subarray(scores: Iterable[float]) -> slice:
    """Return the slice with the largest positive sum (Kadane's algorithm).

    Ties go to the slice that ends first, then to the shortest.
    """
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, index + 1)
            best_sum = running_sum
    return best_slice


def extract_main_text(html: str, weights: Weights) -> str:
    """Return the text of the page's highest-scoring span, one block per line."""
    blocks: list[list[str]] = [[]]
    for token in weights.best_region(Page(html).tokens()):
        if token.breaks_block:
            blocks.append([])
        elif token.feature[1] != "furniture":
            blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Keep pages with one ``<article>`` and add its span as ``content_start`` and ``content_end``.

    These weak labels are sufficient when no hand-labelled pages are available.
    """

    def find_articles(texts: Texts) -> pa.Array:
        spans = []
        for html in texts.strings.to_pylist():
            article_spans = [
                (element.start, element.end or len(html))
                for element in Page(html).elements
                if element.name == "article" and element.zone == "content"
            ]
            spans.append(article_spans[0] if len(article_spans) == 1 else (None, None))
        return pa.array(
            spans, pa.struct({"content_start": pa.int32(), "content_end": pa.int32()})
        )

    span = apply_text_udf(
        find_articles, "content_start int, content_end int", col("html")
    )
    return with_struct_fields(pages, span).where("content_start IS NOT NULL")


def fit_weights(
    pages: DataFrame, sample_size: int = 500, max_sample_bytes: int = 8 << 20
) -> Weights:
    """Fit weights on about ``sample_size`` pages, capped at ``max_sample_bytes`` in total.

    A page's label is the character span from ``content_start`` to ``content_end`` in its ``html``.
    If ``pages`` lacks these columns, the sample is labelled by ``label_by_markup``. Each page
    yields two training examples, with and without markup hints, so the weights generalize to pages
    that have no such hints. If no page is labelled, the initial weights are returned.
    """
    is_labelled = {"content_start", "content_end"} <= set(pages.columns)
    span_cols = ["content_start", "content_end"]
    df = pages.select("page_id", "html", *(span_cols if is_labelled else []))
    sample = samples.stratified_sample(df, lit(True), col("page_id"), sample_size)
    labelled = (sample if is_labelled else label_by_markup(sample)).dropna(
        subset=["html", *span_cols]
    )
    examples = []
    for row in samples.collect_sample(
        labelled, "html", 2 * sample_size, max_sample_bytes
    ).to_pylist():
        page = Page(row["html"])
        content_positions = [
            token.position
            for token in page.tokens()
            if row["content_start"] <= token.position < row["content_end"]
            if _is_text(token) and token.feature[1] != "furniture"
        ]
        if content_positions:
            examples += [
                (page.tokens(use_hints), content_positions[0], content_positions[-1])
                for use_hints in (True, False)
            ]
    return _train_perceptron(examples)


def with_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. The text is empty for null pages and pages that contain only boilerplate.
    """

    def extract_batch(texts: Texts) -> pa.Array:
        return pa.array(
            [extract_main_text(html, weights) for html in texts.strings.to_pylist()]
        )

    return pages.withColumn(
        "text", apply_text_udf(extract_batch, "string", col("html"))
    )


def _train_perceptron(examples: list[tuple[list[Token], int, int]]) -> Weights:
    """Train a structured perceptron with multiplicative updates, so weights never change sign.

    When the predicted span differs from the labelled span, weights increase for features that are
    more frequent in the label and decrease for those that are more frequent in the prediction.
    """
    weights = Weights()
    for epoch in range(1, EPOCHS + 1):
        for tokens, first, last in examples:
            count_diffs: Counter[tuple[str, str, str]] = Counter()
            for token in tokens:
                count_diffs[token.feature] += token.amount * (
                    first <= token.position <= last
                )
            for token in weights.best_region(tokens):
                count_diffs[token.feature] -= token.amount
            gradients = {
                feature: weights[feature] * diff
                for feature, diff in count_diffs.items()
            }
            l1_norm = sum(map(abs, gradients.values()))
            for feature, gradient in gradients.items() if l1_norm else ():
                weights[feature] *= math.exp(LEARNING_RATE / epoch * gradient / l1_norm)
    return weights


def _is_text(token: Token) -> bool:
    return token.feature[0] == "word" and token.amount > 0
