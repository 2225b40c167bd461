"""Outcome probabilities per open status, modelling status transitions as an absorbing Markov chain.

Statuses are free text, so their cardinality is unbounded. They are removed from the chain in passes
using block Gaussian elimination. Each pass partitions the statuses into blocks, lowest degree
first, and selects those with no neighbour in an earlier block. One task per block solves for the
exact exit probabilities of its selected statuses, and all transitions into them are rerouted to
those exits. Each pass eliminates at least the first block, and a fixed fraction of a sparse chain,
so the number of passes is independent of path length. The probabilities are then computed by
back-substitution from the last pass to the first.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
)

from orderstrata.functions import rules
from orderstrata.operators.history import count_status_entries
from orderstrata.sources.folders import materialize

# Approximate number of statuses in the dense linear system that each task solves.
BLOCK_SIZE = 2048
TOLERANCE = 1e-6

_PROBABILITY_COLUMNS = ("p_completed", "p_cancelled", "p_stalled")
# A transition's target is either a probability column name or a status with this prefix.
_STATUS_PREFIX = ">"


def outcome_probabilities(
    changes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``move_count`` and outcome probabilities of each status that is not closed.

    An order ends as completed, cancelled or stalled (no further changes). The job fails if rounding
    errors prevent a status's probabilities from summing to 1.
    """
    counts = materialize(_count_transitions(materialize(count_status_entries(changes))))
    edges, passes = counts, []
    while not edges.isEmpty():
        selected = materialize(_pick(edges, block_size, seed=len(passes)))
        passes.append(materialize(_exit_probabilities(edges.join(selected, "source"))))
        edges = materialize(
            _reroute_transitions(edges.join(selected, "source", "anti"), passes[-1])
        )
    outcomes = passes.pop() if passes else counts
    for exit_probs in reversed(passes):
        outcomes = outcomes.union(
            materialize(_reroute_transitions(exit_probs, outcomes))
        )

    probs = (
        outcomes.groupBy("source")
        .pivot("target", _PROBABILITY_COLUMNS)
        .sum("weight")
        .fillna(0.0)
    )
    sums_to_one = F.abs(sum(map(col, _PROBABILITY_COLUMNS)) - 1) < TOLERANCE
    totals = counts.groupBy("source").agg(
        F.sum("weight").cast("bigint").alias("move_count")
    )
    return (
        probs.where(
            assert_true(sums_to_one, "The odds of a status do not add up to 1").isNull()
        )
        .join(totals, "source")
        .select(
            substr("source", lit(len(_STATUS_PREFIX) + 1)).alias("status"),
            "move_count",
            *(least(name, lit(1.0)).alias(name) for name in _PROBABILITY_COLUMNS),
        )
    )


def _count_transitions(entries: DataFrame) -> DataFrame:
    """Return edges from ``source`` to ``target``, with the transition count as ``weight``.

    Every entry into a status has one outgoing transition, so entries that lead to no other status
    are counted as stalled.
    """

    def to_node(status_col: str) -> Column:
        return concat(
            when(rules.is_closed(status_col), "p_").otherwise(_STATUS_PREFIX),
            status_col,
        )

    def to_edge(source: Column, target: Column, weight: Column) -> Column:
        return struct(
            source.alias("source"), target.alias("target"), weight.alias("weight")
        )

    src = to_node("from_status")
    dst = to_node("to_status")
    count = col("entries")
    stalled = lit("p_stalled")
    edges = (
        to_edge(src, dst, count),
        to_edge(src, stalled, -count),
        to_edge(dst, stalled, count),
    )
    return (
        entries.select(inline(array(*edges)))
        .where(col("source").startswith(_STATUS_PREFIX))
        .groupBy("source", "target")
        .agg(F.sum("weight").cast("double").alias("weight"))
        .where(col("weight") > 0)
    )


def _pick(edges: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Select statuses to eliminate, as ``source`` and ``block``, with no edges between blocks."""
    endpoints = edges.select(explode(array("source", "target")).alias("source"))
    degree_buckets = materialize(
        endpoints.where(col("source").startswith(_STATUS_PREFIX))
        .groupBy("source")
        .agg(floor(log2(F.count("*"))).alias("grade"))
    )
    position, offset = lit(None), 0
    for bucket, size in sorted(degree_buckets.groupBy("grade").count().collect()):
        index_in_bucket = pmod(xxhash64("source", lit(seed)), size)
        position = when(col("grade") == bucket, offset + index_in_bucket).otherwise(
            position
        )
        offset += size
    blocks = degree_buckets.select(
        "source", floor(position / block_size).alias("block")
    )
    src_block = col("block")
    dst_block = col("target_block")
    deferred = when(src_block > dst_block, col("source")).when(
        src_block < dst_block, col("target")
    )
    block_edges = edges.join(blocks, "source").join(
        blocks.toDF("target", "target_block"), "target"
    )
    return blocks.join(
        block_edges.select(deferred.alias("source")).distinct(), "source", "anti"
    )


def _exit_probabilities(edges: DataFrame) -> DataFrame:
    """Compute, per ``source``, the probability of first leaving its block's sources at a target."""

    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        rows, sources = pd.factorize(block["source"])
        columns = sources.get_indexer(block["target"])
        weights = block["weight"].to_numpy()
        is_exit = columns < 0
        exit_columns, targets = pd.factorize(block["target"][is_exit])
        coefficients = np.diag(np.bincount(rows, weights))
        coefficients[rows[~is_exit], columns[~is_exit]] -= weights[~is_exit]
        exit_weights = np.zeros((len(sources), len(targets)))
        exit_weights[rows[is_exit], exit_columns] = weights[is_exit]
        probs = np.linalg.solve(coefficients, exit_weights)
        i, j = np.nonzero(probs > np.finfo(float).eps)
        result = {"source": sources[i], "target": targets[j], "weight": probs[i, j]}
        return pd.DataFrame(result)

    schema = "source string, target string, weight double"
    return edges.groupBy("block").applyInPandas(solve_block, schema)


def _reroute_transitions(edges: DataFrame, exit_probs: DataFrame) -> DataFrame:
    """Redirect ``edges`` into a source of ``exit_probs`` to its exits, weighted by probability."""
    return (
        edges.join(exit_probs.toDF("target", "beyond", "share"), "target", "left")
        .groupBy("source", coalesce("beyond", "target").alias("target"))
        .agg(F.sum(col("weight") * coalesce("share", lit(1.0))).alias("weight"))
    )
