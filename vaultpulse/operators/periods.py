"""Date ranges covered by a batch, used for partition pruning when a job reads its history."""

from __future__ import annotations

import functools
import itertools
import math
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vaultpulse.functions.utc import DAY, time_bucket

# Above this many ranges, the closest ones are merged, so the gaps between them are also read.
MAX_PERIODS = 64
DAY_NO = "day_no"


def day_number() -> Column:
    """Return the partition column for a job's history: `date` as days since the epoch."""
    return time_bucket("date", DAY).alias(DAY_NO)


@dataclass(frozen=True)
class DayRanges:
    """Inclusive (first, last) ranges of day numbers, and whether any row has a null date."""

    days: list[tuple[int, int]]
    undated: bool

    @classmethod
    def of(cls, rows: DataFrame) -> DayRanges:
        """Build ranges covering every `date` in `rows`. An isolated old reading adds one day, not every day since."""
        distinct_days = {
            day for (day,) in rows.select(day_number()).distinct().collect()
        }
        days = sorted(distinct_days - {None})
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in itertools.pairwise(days)
            if next_day - prev_day > 1
        ]
        longest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_PERIODS - 1]
        bounds = sorted(itertools.chain(days[:1], *longest_gaps, days[-1:]))
        return cls(list(zip(bounds[::2], bounds[1::2])), None in distinct_days)

    def hold_day(self, before: int = 0, after: int = 0) -> Column:
        """Return a partition pruning filter for the ranges, padded by `before` and `after` microseconds."""
        day = col(DAY_NO)
        days_before = math.ceil(before / DAY)
        days_after = math.ceil(after / DAY)
        range_filters = (
            day.between(first - days_before, last + days_after)
            for first, last in self.days
        )
        return functools.reduce(
            operator.or_, range_filters, day.isNull() & self.undated
        )
