"""The three windowed vault queries, shared by batch and streaming jobs.

All aggregates are Spark built-ins that support partial aggregation, so a skewed vault is reduced
map-side, and a stream keeps aggregate state per window instead of buffering readings.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    size,
    stddev_pop,
    stddev_samp,
)

from vaultpulse.functions.readings import (
    all_not_null,
    disk_label,
    is_failure,
    is_finite,
)
from vaultpulse.operators.quantiles import approx_quantile_aggregates
from vaultpulse.operators.ranking import TOP_N, failure_ranking
from vaultpulse.operators.windows import GLOBAL, WINDOW_KEYS, with_windows
from vaultpulse.schema import HOURS, TEMPERATURE

QUARTILES = {"p25_s9": 0.25, "p50_s9": 0.5, "p75_s9": 0.75}


@dataclass(frozen=True)
class WindowQuery(ABC):
    """An aggregation over tumbling windows of `sizes`, aligned to `origin` in microseconds since the epoch."""

    name: ClassVar[str]
    channel: ClassVar[str]
    keys: ClassVar[tuple[str, ...]] = (*WINDOW_KEYS, "vault_id")

    sizes: Sequence[str]
    origin: int = 0

    @property
    def sizes_label(self) -> str:
        return "_".join(self.sizes)

    @abstractmethod
    def counts(self) -> Column:
        """Return the filter predicate that selects the readings to aggregate."""

    @abstractmethod
    def measures(self) -> list[Column]:
        """Return the aggregate expressions to compute for each group."""

    def groups(self, readings: DataFrame, *extra_keys: Column) -> GroupedData:
        windowed_df = with_windows(
            readings.filter(self.counts()), self.sizes, origin=self.origin
        )
        return windowed_df.groupBy(*self.keys, *extra_keys)

    def totals(self, readings: DataFrame) -> DataFrame:
        return self.groups(readings).agg(*self.measures())

    def answer(self, readings: DataFrame) -> DataFrame:
        """Compute the final query results for `readings`."""
        return self.totals(readings)


@dataclass(frozen=True)
class TemperatureQuery(WindowQuery):
    """Reading count per vault, with the mean and standard deviation of non-null temperatures."""

    name = "temperature"
    channel = "query1_out"

    sizes: Sequence[str] = ("1d", "3d", GLOBAL)
    vaults: tuple[int, int] = (1000, 1020)
    population_deviation: bool = False

    def counts(self) -> Column:
        return col("vault_id").between(*self.vaults) & all_not_null("date")

    def measures(self) -> list[Column]:
        stddev_func = stddev_pop if self.population_deviation else stddev_samp
        return [
            F.min("date").alias("first_ts"),
            count("*").alias("n_events"),
            avg(TEMPERATURE).alias("mean_s194"),
            stddev_func(TEMPERATURE).alias("stddev_s194"),
        ]


@dataclass(frozen=True)
class FailureRankingQuery(WindowQuery):
    """The vaults with the most failures, with model and serial number of their failed disks.

    Its totals are tallies per `disk`, so that each is small and those of a busy vault are spread out.
    """

    name = "failure_ranking"
    channel = "query2_out"

    sizes: Sequence[str] = ("1d", "3d", GLOBAL)
    length: int = TOP_N

    def counts(self) -> Column:
        return is_failure() & all_not_null("date", "vault_id")

    def measures(self) -> list[Column]:
        return [count("*").alias("failures")]

    def groups(self, readings: DataFrame, *extra_keys: Column) -> GroupedData:
        return super().groups(readings, disk_label().alias("disk"), *extra_keys)

    def answer(self, readings: DataFrame) -> DataFrame:
        return failure_ranking(self.totals(readings), WINDOW_KEYS, self.length)


@dataclass(frozen=True)
class HoursQuartilesQuery(WindowQuery):
    """Exact min and max, and approximate quartiles, of power-on hours per vault."""

    name = "hours_quartiles"
    channel = "query3_out"

    sizes: Sequence[str] = ("30m", "1h", "1d")
    vaults: tuple[int, int] = (1090, 1120)

    def counts(self) -> Column:
        return (
            col("vault_id").between(*self.vaults)
            & all_not_null("date")
            & is_finite(HOURS)
        )

    def measures(self) -> list[Column]:
        return [count("*").alias("n_events"), *five_number_summary(col(HOURS))]


@dataclass(frozen=True)
class PooledHoursQuartilesQuery(HoursQuartilesQuery):
    """Power-on hours statistics pooled across all vaults in the range."""

    name = "pooled_hours_quartiles"
    channel = "query3_pooled_out"
    keys = WINDOW_KEYS

    def measures(self) -> list[Column]:
        # Streaming does not support distinct counts. collect_set is safe because the vault range bounds its size.
        n_vaults = size(collect_set("vault_id"))
        return [
            count("*").alias("n_events"),
            n_vaults.alias("n_vaults"),
            *five_number_summary(col(HOURS)),
        ]


QUERIES = (TemperatureQuery(), FailureRankingQuery(), HoursQuartilesQuery())


def five_number_summary(hours: Column) -> list[Column]:
    """Return aggregate expressions for the minimum, approximate quartiles and maximum."""
    return [
        F.min(hours).cast("double").alias("min_s9"),
        *approx_quantile_aggregates(hours, QUARTILES),
        F.max(hours).cast("double").alias("max_s9"),
    ]
