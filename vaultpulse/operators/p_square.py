"""The P-square quantile estimator of Jain and Chlamtac (1985), run per group over sorted rows.

The estimator is order-dependent and its state is not mergeable, so each quantile of a group must be computed
by a single task. That task streams the rows and keeps only the markers in memory.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import to_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_MARKERS = 5
STATE_SCHEMA = "share double, n_events bigint, heights array<double>, positions array<bigint>, estimate double"


class PSquareEstimator:
    """Estimates the quantile `share` using five markers. For up to five values, the heights are the sorted values."""

    def __init__(
        self, share: float, heights: Sequence[float] = (), positions: Sequence[int] = ()
    ):
        self.share = share
        self.heights = list(heights)
        self.positions = list(positions)

    def add(self, values: list[float]) -> None:
        """Update the markers with `values`. This is a hot loop, so the markers are held in local float variables."""
        n_missing = NUM_MARKERS - len(self.heights)
        if n_missing:
            self.heights = sorted(self.heights + values[:n_missing])
            self.positions = list(range(1, len(self.heights) + 1))
        if not (values := values[n_missing:]):
            return
        h0, h1, h2, h3, h4 = self.heights
        _, n1, n2, n3, n4 = map(float, self.positions)
        prior_counts = n4 + np.arange(len(values))
        desired_positions = (
            (1 + prior_counts * increment).tolist()
            for increment in (self.share / 2, self.share, (1 + self.share) / 2)
        )
        for value, desired1, desired2, desired3 in zip(values, *desired_positions):
            if value < h3:
                n3 += 1.0
                if value < h2:
                    n2 += 1.0
                    if value < h1:
                        n1 += 1.0
                        if value < h0:
                            h0 = value
            elif value > h4:
                h4 = value
            n4 += 1.0
            if not -1.0 < desired1 - n1 < 1.0:
                h1, n1 = _adjust_marker(h0, h1, h2, 1.0, n1, n2, desired1)
            if not -1.0 < desired2 - n2 < 1.0:
                h2, n2 = _adjust_marker(h1, h2, h3, n1, n2, n3, desired2)
            if not -1.0 < desired3 - n3 < 1.0:
                h3, n3 = _adjust_marker(h2, h3, h4, n2, n3, n4, desired3)
        self.heights, self.positions = [h0, h1, h2, h3, h4], [
            1,
            int(n1),
            int(n2),
            int(n3),
            int(n4),
        ]

    def state(self) -> dict:
        count = self.positions[-1]
        estimate = (
            self.heights[2]
            if count > NUM_MARKERS
            else self.heights[math.ceil(self.share * count) - 1]
        )
        return {
            "n_events": count,
            "heights": self.heights,
            "positions": self.positions,
            "estimate": estimate,
        }


def _adjust_marker(
    left_height: float,
    height: float,
    right_height: float,
    left_pos: float,
    pos: float,
    right_pos: float,
    desired_pos: float,
) -> tuple[float, float]:
    """Move a marker one step towards its desired position, unless a neighbour already occupies that step.

    The new height uses parabolic interpolation, falling back to linear interpolation.
    """
    left_gap = pos - left_pos
    right_gap = right_pos - pos
    step, gap, neighbour_height = (
        (1.0, right_gap, right_height)
        if desired_pos > pos
        else (-1.0, left_gap, left_height)
    )
    if gap == 1.0:
        return height, pos
    weighted_slopes = (left_gap + step) * (right_height - height) / right_gap + (
        right_gap - step
    ) * (height - left_height) / left_gap
    parabolic = height + step / (left_gap + right_gap) * weighted_slopes
    return (
        parabolic
        if left_height < parabolic < right_height
        else height + (neighbour_height - height) / gap
    ), pos + step


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches at key boundaries."""
    for batch in batches:
        columns = [batch[name].to_numpy() for name in keys]
        boundaries = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in columns], axis=0)
            )
            + 1
        )
        for start, end in zip([0, *boundaries], [*boundaries, batch.num_rows]):
            yield batch.slice(start, end - start)


def update_marker_states(
    values_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    quantiles: Sequence[float],
) -> DataFrame:
    """Return the state of each group and quantile after processing the `value` column in `order_cols` order.

    Key and order columns must not contain nulls. `states_df` holds the previous states, as the keys followed by
    `STATE_SCHEMA`; a group without one starts from an empty state. Quantiles are independent, so they are
    included in the partition key to run in parallel.
    """
    arrow_schema, keys = to_arrow_schema(states_df.schema), [*keys, "share"]

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = estimator = None
        for group_batch in _split_batches_by_key(batches, keys):
            first_row = group_batch.slice(0, 1).to_pylist()[0]
            if current_key != {name: first_row[name] for name in keys}:
                if current_key is not None:
                    yield pa.RecordBatch.from_pylist(
                        [current_key | estimator.state()], arrow_schema
                    )
                current_key = {name: first_row[name] for name in keys}
                estimator = PSquareEstimator(
                    first_row["share"], **json.loads(first_row["markers"] or "{}")
                )
            estimator.add(group_batch["value"].drop_null().to_numpy().tolist())
        if current_key is not None:
            yield pa.RecordBatch.from_pylist(
                [current_key | estimator.state()], arrow_schema
            )

    # A stored state has nulls in the order columns, so it sorts before the values of its group. It is
    # serialised as JSON because Spark is very slow to convert a mostly null array column to Arrow.
    markers_df = states_df.selectExpr(
        *keys, "to_json(struct(heights, positions)) AS markers"
    )
    exploded_df = values_df.withColumn("share", explode(lit(list(quantiles)))).select(
        *keys, *order_cols, "value"
    )
    combined_df = exploded_df.unionByName(markers_df, allowMissingColumns=True)
    return (
        combined_df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_cols)
        .drop(*order_cols)
        .mapInArrow(update_partition, states_df.schema)
    )
