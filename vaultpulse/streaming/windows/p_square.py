"""Daily quartiles of power-on hours using the P-square estimator, which stores only five markers per quantile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, timestamp_micros, when

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.utc import DAY, time_bucket
from vaultpulse.operators import p_square
from vaultpulse.plans.vaults.questions import QUARTILES, HoursQuartilesQuery
from vaultpulse.schema import HOURS, TEMPERATURE
from vaultpulse.streaming.job import InOrderJob, run_in_arrival_order
from vaultpulse.streaming.progress import observe_input_latency

_GROUP_KEYS = ("day_no", "vault_id")
_ARRIVAL_ORDER = ("ingest_ts", "reading_id")


class PSquareJob(InOrderJob):
    """Updates the P-square markers for each day and vault with power-on hours, in arrival order.

    The query covers few vaults, so the marker state for all days is small and each batch overwrites it.
    """

    tie_breakers = ("reading_id",)

    def __init__(
        self,
        readings: DataFrame,
        folder: str,
        question: HoursQuartilesQuery = HoursQuartilesQuery(),
    ):
        columns = {
            "day_no": time_bucket("date", DAY),
            "value": col(HOURS).cast("double"),
        }
        values = observe_input_latency(readings.filter(question.counts())).withColumns(
            columns
        )
        super().__init__(
            "hours_p_square",
            values.select(*_GROUP_KEYS, *_ARRIVAL_ORDER, "value"),
            folder,
        )
        self._markers = self.state_table(
            "markers", f"day_no bigint, vault_id int, {p_square.STATE_SCHEMA}"
        )
        ddl = schema.dataframe_ddl(_quartiles(self._markers.read(before=0)))
        self._quartiles = self.output_table(
            f"{question.channel}/p_square", ddl, csv=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_state = self._markers.read(before=batch_id)
        updated_state = p_square.update_marker_states(
            batch_df,
            previous_state,
            _GROUP_KEYS,
            _ARRIVAL_ORDER,
            list(QUARTILES.values()),
        )
        self._markers.replace(updated_state, batch_id)
        self._quartiles.replace(
            _quartiles(self._markers.written_in(batch_id)), batch_id
        )

    def results(self) -> DataFrame:
        return self._quartiles.read()


def _quartiles(markers: DataFrame) -> DataFrame:
    return markers.groupBy(
        timestamp_micros(col("day_no") * DAY).alias("window_start"), "vault_id"
    ).agg(
        F.max("n_events").alias("n_events"),
        F.min(array_min("heights")).alias("min_s9"),
        *(
            F.max(when(col("share") == quantile, col("estimate"))).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        F.max(array_max("heights")).alias("max_s9"),
    )


@query
def hours_p_square_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Track daily quartiles of power-on hours for vaults 1090 to 1120 with the P-square estimator."""
    unused_columns = ("serial_number", "model", "failure", TEMPERATURE)
    return run_in_arrival_order(spark, tables, PSquareJob, unused_columns).results()
