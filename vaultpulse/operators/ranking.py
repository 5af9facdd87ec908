"""Rank vaults by failure count, breaking ties by ascending vault ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    desc,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from vaultpulse.operators.joins import null_safe_join
from vaultpulse.operators.sequences import KeyedSequences, sum_before

TOP_N = 10

# Tied vaults are ranked in blocks of at most 2**14 rows.
_BLOCK_BITS = 14


def rank_top_vaults(
    totals: DataFrame,
    window_keys: Sequence[str],
    by: str = "failures",
    length: int = TOP_N,
) -> DataFrame:
    """Return the top `length` vaults in each window, with their `rank`.

    Spark limits each task's output to `length` rows per window before the shuffle.
    """
    rank = row_number().over(
        Window.partitionBy(*window_keys).orderBy(desc(by), "vault_id")
    )
    return totals.withColumn("rank", rank).filter(col("rank") <= length)


def with_failed_disks(
    ranked: DataFrame, failure_counts: DataFrame, on: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Add `failures`, `failed_disks` and `extra_aggs` to the ranked vaults by aggregating `failure_counts`.

    Each row of `failure_counts` holds the `failures` of one `disk`. Disk lists are collected only here,
    for the ranked vaults. There are only a few of those per time window, so they can be broadcast.
    """
    failed_disks = array_join(sort_array(collect_set("disk")), ";").alias(
        "failed_disks"
    )
    by_vault = null_safe_join(failure_counts, broadcast(ranked), on).groupBy(
        *ranked.columns
    )
    return by_vault.agg(F.sum("failures").alias("failures"), failed_disks, *extra_aggs)


def failure_ranking(
    failure_counts: DataFrame,
    window_keys: Sequence[str],
    length: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the `length` vaults with the most failures in each window, with their failed disks."""
    keys = [*window_keys, "vault_id"]
    ranked = rank_top_vaults(
        failure_counts.groupBy(*keys).agg(F.sum("failures").alias("failures")),
        window_keys,
        length=length,
    )
    return with_failed_disks(
        ranked.select(*window_keys, "rank", "vault_id"),
        failure_counts,
        keys,
        *extra_aggs,
    )


def rank_all_vaults(totals: DataFrame, window_keys: Sequence[str]) -> DataFrame:
    """Add a `rank` by `failures` to every vault, without shuffling an entire window to a single task."""
    sequences = KeyedSequences(
        totals.withColumn("_fewer", -col("failures")),
        window_keys,
        ["_fewer", "vault_id"],
    )
    blocks = sequences.split(struct("_fewer", shiftright("vault_id", _BLOCK_BITS)))
    indexed = blocks.scan(_ahead=sum_before(lit(1)))
    return indexed.withColumn("rank", (col("_ahead") + 1).cast("int")).drop(
        "_fewer", "_ahead"
    )
