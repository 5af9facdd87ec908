"""Gap-based sessionization of events per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from vaultpulse.functions.utc import micros_between


def with_session_no(spans: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Assign the same `session_no` to spans (`start_ts` to `end_ts`) that overlap or are at most `max_gap` apart.

    Events in the same tumbling window of length `max_gap` always share a session, so callers pre-aggregate
    them into one span. This bounds the rows per key by the time range, regardless of event volume.
    """
    window = Window.partitionBy(key).orderBy("start_ts", "end_ts")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        micros_between(max_previous_end, "start_ts") > max_gap, lit(True)
    )
    flagged = spans.withColumn("_opens", is_session_start.cast("int"))
    return flagged.withColumn("session_no", F.sum("_opens").over(window)).drop("_opens")
