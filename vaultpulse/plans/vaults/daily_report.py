"""Daily operations report covering all vaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, count_if, stddev_samp

from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null, finite_or_null, is_failure
from vaultpulse.functions.utc import utc_day
from vaultpulse.operators.ranking import rank_all_vaults
from vaultpulse.schema import HOURS, TEMPERATURE
from vaultpulse.sources.batch_table import publish
from vaultpulse.sources.storage import checkpointed, create_work_folder
from vaultpulse.sources.tables import read_table

_KEYS = ["event_day", "vault_id"]


def build_daily_report(readings: DataFrame) -> DataFrame:
    """Aggregate reading volume, failures, temperature and disk age per day and vault.

    Disk counts are aggregated separately because they are the only metrics that shuffle nearly every reading.
    """
    valid_df = readings.filter(all_not_null("date", "vault_id")).withColumn(
        "event_day", utc_day("date")
    )
    health_aggs = {
        "mean_s194": avg(TEMPERATURE),
        "stddev_s194": stddev_samp(TEMPERATURE),
        "max_s194": F.max(TEMPERATURE),
        "min_s9": F.min(finite_or_null(HOURS)),
        "max_s9": F.max(finite_or_null(HOURS)),
    }
    count_aggs = count("*").alias("n_events"), count_if(is_failure()).alias("failures")
    vault_stats = valid_df.groupBy(*_KEYS).agg(
        *count_aggs, *(expr.alias(name) for name, expr in health_aggs.items())
    )
    report_df = rank_all_vaults(checkpointed(vault_stats), ["event_day"]).join(
        _count_disks(valid_df), _KEYS
    )
    failure_rank = F.expr("CASE WHEN failures > 0 THEN rank END AS failure_rank")
    return report_df.select(
        *_KEYS,
        "n_events",
        "n_disks",
        "failures",
        "failed_disks",
        failure_rank,
        *health_aggs,
    )


def _count_disks(readings: DataFrame) -> DataFrame:
    disks = readings.groupBy(*_KEYS, "serial_number").agg(
        bool_or(is_failure()).alias("failed")
    )
    failed_count = F.expr("count(serial_number) FILTER (WHERE failed) AS failed_disks")
    return disks.groupBy(*_KEYS).agg(
        count("serial_number").alias("n_disks"), failed_count
    )


@query
def vault_daily_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write a CSV report of reading volume, temperature, failures and disk age per day and vault."""
    return publish(
        build_daily_report(read_table(spark, tables, "disk_readings")),
        create_work_folder(spark, "report"),
        csv=True,
    )
