"""Mix sources to target weights using deterministic hash-based sampling.

Each source is repeated in full as many times as its target allows, and documents whose sampling hash (`draw`)
is below a threshold get one extra copy. The threshold is found from word-count histograms over the hash, which
avoids sorting or shuffling documents. All budgets use the same hashes, so a smaller mix is a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from vaultpulse.llm.documents import WORD_PATTERN, sanitize_text, unique_column_name
from vaultpulse.operators.joins import broadcast_if_small, null_safe_join
from vaultpulse.sources.storage import staged

_DRAW_BITS = 60
_BUCKET_BITS = 12
_PLAN_KEY = ["budget", "source"]


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Map each source to its weight. Unlisted sources get weight 0 and are excluded from the mix."""
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cycled_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return get(lit([float(weight) for weight in weights]), rank % len(weights))


def _sampling_hash(seed: int) -> Column:
    sampling_key = coalesce(col("doc_id").cast("bigint"), xxhash64("text"))
    return shiftrightunsigned(xxhash64(lit(seed), sampling_key), 64 - _DRAW_BITS)


def _copy_count(sampling_hash: Column, passes: Column, threshold: Column) -> Column:
    return (passes + (sampling_hash < threshold).cast("int")).cast("int")


@dataclass(frozen=True)
class MixPlan:
    """Word count and sampling hash per document, plus full passes and hash threshold per budget and source."""

    sizes: DataFrame
    thresholds: DataFrame
    budgets: Sequence[float]
    seed: int

    def report(self, budget: float = 1.0) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source` for each input row."""
        report_df = null_safe_join(self.sizes, self._of_budget(budget), ["source"])
        report_df = report_df.withColumn(
            "copies", _copy_count(col("draw"), col("passes"), col("threshold"))
        )
        sampled_words = (col("size") * col("copies")).alias("taken")
        return report_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Resample `docs`, dropping or repeating each row according to its planned copy count."""
        plan_col = unique_column_name(docs, "plan")
        copy_col = unique_column_name(docs, "copy")
        plans = self._of_budget(budget).select(
            struct("source", "passes", "threshold").alias(plan_col)
        )
        plan = col(plan_col)
        docs_with_plan = docs.join(plans, col("source").eqNullSafe(plan.source))
        repeats = array_repeat(
            lit(0), _copy_count(_sampling_hash(self.seed), plan.passes, plan.threshold)
        )
        return docs_with_plan.withColumn(copy_col, explode(repeats)).drop(
            plan_col, copy_col
        )

    def _of_budget(self, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the plan has the budgets {list(self.budgets)}, not {budget}"
            )
        return self.thresholds.filter(col("budget") == budget)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate each of `budgets`, a multiple of the total word count of `docs`, across the values of `source`.

    `weight` is evaluated on a DataFrame with one row per source. Targets are capped at `max_repeats` times the
    source size, and the excess is redistributed by weight. Documents are never split, so a source can miss its
    target by up to half a document. Null is treated as its own source. Rows with the same id, such as duplicates,
    share a hash and are sampled together. Rows with a null id are hashed by text. Empty texts have size 0.
    """
    word_count = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint")
    sizes = staged(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
    )
    targets = broadcast_if_small(_compute_targets(sources, budgets, max_repeats))
    thresholds = null_safe_join(
        targets, _compute_thresholds(sizes, targets), _PLAN_KEY, "left"
    ).fillna({"threshold": 0})
    return MixPlan(sizes, broadcast_if_small(thresholds), budgets, seed)


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute each target word count, split into full `passes` over the source and a remainder (`wanted`).

    Uses water-filling: sources saturate in order of cap per unit weight. Assuming a prefix of them is saturated
    gives a candidate level, the remaining words per unit of remaining weight. The true level is the maximum.
    """
    weight = col("weight")
    cap = col("source_size") * max_repeats
    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    saturated_words = (
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    reverse_window = budget_window.orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("source")
    )
    remaining_weight = F.sum(weight).over(reverse_window)
    level = try_divide(
        col("budget") * F.sum("source_size").over(budget_window) - saturated_words,
        remaining_weight,
    )
    targets = sources.withColumn(
        "budget", explode(lit(sorted({float(budget) for budget in budgets})))
    )
    allocation = coalesce(F.max("level").over(budget_window) * weight, lit(0.0))
    targets = targets.withColumn("level", level).withColumn(
        "target", least(allocation, cap.cast("double"))
    )
    target_words = F.round("target").cast("bigint")
    pass_size = greatest("source_size", lit(1))
    pass_cols = [
        call_function("div", target_words, pass_size).alias("passes"),
        (target_words % pass_size).alias("wanted"),
    ]
    return targets.select(*_PLAN_KEY, "source_size", "target", *pass_cols)


def _compute_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each threshold by refining the bucket where cumulative words exceed `wanted` until one hash remains."""
    bounds = targets.select(
        *_PLAN_KEY, "wanted", lit(0).alias("low"), lit(2**_DRAW_BITS).alias("high")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy(*_PLAN_KEY).orderBy("low")
    ) - col("words")
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        docs_in_range = null_safe_join(sizes, bounds, ["source"]).filter(
            "size > 0 AND draw BETWEEN low AND high"
        )
        histogram = docs_in_range.groupBy(
            *_PLAN_KEY, "wanted", shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remaining = histogram.withColumn("wanted", col("wanted") - preceding_words)
        bounds = broadcast_if_small(
            remaining.filter("wanted >= 0 AND wanted < words").drop("bucket")
        )
        if bounds.filter("low < high").isEmpty():
            break
    include_boundary = 2 * col("wanted") >= col("words")
    return bounds.select(
        *_PLAN_KEY, (col("low") + include_boundary.cast("int")).alias("threshold")
    )
