"""Builders for test documents. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, length, lit, when

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "123 456 !?",
    "It's 'tis we'll they're I'VE ''s 'd'm",
    "no break em line\x85next\x1cfile\x00null",
    "naïve é İstanbul ẞ 漢字かな हिन्दी 👩‍👩‍👧 ٣½ \U00010d50",
    "<|endoftext|> inside <|endoftext|><|endoftext|>",
    "line\r\nline\r\nline\nline",
    "x" * 20_000,
]


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Texts with different seeds are very unlikely to share any."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


ITEM = make_random_text(71, 30)
SHARED = make_random_text(72, 30)
# The operators' intermediate column names, followed by their output column names.
CONFLICTING_COLUMNS = (
    "doc version size ticket line group start label kept shard n_tokens copies".split()
)


def replace_words(text: str, positions: Iterable[int], seed: int) -> str:
    """Replace the words at ``positions`` in ``text`` with random words."""
    words = text.split(" ")
    for position in positions:
        words[position] = make_random_text(seed * 100_003 + position, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build a DataFrame of ``text``, extra columns and ``doc_id`` (numbered from 0 by default)."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    extra_columns = {
        name: pa.array(list(values), pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).coalesce(2)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect ``df`` into a dict indexed by ``key``, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_column_by_key(folder: str, table_name: str, column: str) -> dict:
    """Read ``column`` from a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, duplicate rows and ids, a huge text and conflicting column names.

    The text of document 99 is intentionally invalid UTF-8.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, SHARED),
        (20, SHARED),
        (20, make_random_text(3, 20)),
        (21, SHARED),
    ]
    rows += [(None, ITEM), (None, None), (30, make_random_text(4, 170_000)), (99, "")]
    ids, texts = zip(*rows, strict=True)
    labels = [None if doc_id == 21 else "xx" for doc_id in ids]
    corrupt_text = when(col("doc_id") == 99, lit(b"bad \xff\xc3 bytes").cast("string"))
    return documents(spark, texts, doc_id=ids, lang=labels, source=labels).withColumns(
        {
            "text": corrupt_text.otherwise(col("text")),
            "n_chars": length("text").cast("long"),
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")),
        }
    )
