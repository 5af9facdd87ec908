"""Allowed lateness for event-time windows, so that jobs can evict the state of old windows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from vaultpulse import schema
from vaultpulse.functions.utc import DAY, floor_time, micros_between
from vaultpulse.operators.screening import first_failed_check
from vaultpulse.operators.windows import GLOBAL, window_length
from vaultpulse.plans.vaults.questions import WindowQuery
from vaultpulse.streaming.job import InOrderJob
from vaultpulse.streaming.progress import observe_input_latency

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LatenessPolicy:
    """Accepts or rejects a reading by its own event and arrival times, independent of batching and other readings.

    A reading is late if it arrives `wait` or more after the end of the query's longest window, and early
    if its event time is more than `lead` after its arrival. Batches may be out of order by up to `disorder`.
    All three are in microseconds.
    """

    wait: int
    lead: int = DAY
    disorder: int = DAY

    def fault(self, question: WindowQuery) -> Column:
        """Return the rejection reason: 'late', 'early', or null for an on-time reading."""
        length = _max_window_length(question)
        window_start = floor_time("date", length, question.origin)
        return first_failed_check(
            late=micros_between(window_start, "ingest_ts") >= length + self.wait,
            early=micros_between("ingest_ts", "date") > self.lead,
        )

    def timely(self, readings: DataFrame, question: WindowQuery) -> DataFrame:
        return readings.filter(self.fault(question).isNull())

    def expiring_groups(
        self, readings: DataFrame, question: WindowQuery
    ) -> GroupedData:
        """Group on-time readings for the query, with a watermark delay long enough that none of them is dropped."""
        length = _max_window_length(question)
        delay = self.wait + self.lead + self.disorder
        window = F.window(
            "date",
            f"{length} microseconds",
            startTime=f"{question.origin % length} microseconds",
        )
        return question.groups(
            self.timely(readings, question).withWatermark(
                "date", f"{delay} microseconds"
            ),
            window,
        )


def _max_window_length(question: WindowQuery) -> int:
    if GLOBAL in question.sizes:
        raise ValueError(
            "the window over all time never expires, so it takes no lateness"
        )
    lengths = [window_length(size) for size in question.sizes]
    if any(max(lengths) % length for length in lengths):
        raise ValueError(
            f"with a lateness, each of the sizes {question.sizes} must divide the longest"
        )
    return max(lengths)


class DivertJob(InOrderJob):
    """Writes the readings rejected by a query's lateness policy to a side output, each with its `reason`."""

    def __init__(
        self,
        question: WindowQuery,
        readings: DataFrame,
        folder: str,
        lateness: LatenessPolicy,
    ):
        flagged_df = observe_input_latency(
            readings.filter(question.counts())
        ).withColumn("reason", lateness.fault(question))
        name = f"{question.name}_{question.sizes_label}"
        super().__init__(f"divert_{name}", flagged_df, folder)
        self.disorder = lateness.disorder
        self._diverted = self.output_table(
            f"diverted/{name}", schema.dataframe_ddl(flagged_df)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._diverted.append(batch_df.filter("reason IS NOT NULL"), batch_id)
        log.info(
            "%s batch %d: %d readings diverted",
            self.name,
            batch_id,
            self._diverted.written_in(batch_id).count(),
        )

    def results(self) -> DataFrame:
        return self._diverted.read()
