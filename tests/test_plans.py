"""Test the physical plan properties that jobs rely on to perform well at scale."""

import re

import pytest
from pyspark.sql.functions import count

from vaultpulse.operators import joins
from vaultpulse.plans.exports.loading import screen_export_lines
from vaultpulse.plans.raw import cleaning, profiling
from vaultpulse.plans.readings.exchange import screen_readings
from vaultpulse.plans.vaults.questions import (
    FailureRankingQuery,
    HoursQuartilesQuery,
    TemperatureQuery,
)
from vaultpulse.schema import HOURS, REQUIRED_COLUMNS, TEMPERATURE
from vaultpulse.session import BROADCAST_BYTES
from vaultpulse.sources.tables import read_table
from vaultpulse.streaming.ingestion.decoding import screen_messages
from vaultpulse.streaming.ingestion.posts import screen_posts


@pytest.fixture
def plan(spark, sample_tables, capsys):
    """Provide a helper that runs a transformation on a table and returns the executed plan."""

    def get_executed_plan(transform, table_name, mode="simple"):
        df = transform(read_table(spark, sample_tables, table_name))
        df.collect()
        df.explain(mode)
        plan_text = capsys.readouterr().out
        return (
            plan_text.partition("== Initial Plan ==")[0]
            if mode == "simple"
            else plan_text
        )

    return get_executed_plan


def get_scanned_columns(formatted_plan):
    return {
        name
        for read_schema in re.findall("ReadSchema: (.*)", formatted_plan)
        for name in re.findall(r"(\w+):", read_schema)
    }


@pytest.mark.parametrize(
    ("question", "pushed", "columns"),
    [
        (TemperatureQuery(), "LessThanOrEqual(vault_id,1020)", {TEMPERATURE}),
        (
            FailureRankingQuery(),
            "EqualTo(failure,1)",
            {"failure", "model", "serial_number"},
        ),
        (HoursQuartilesQuery(), "GreaterThanOrEqual(vault_id,1090)", {HOURS}),
    ],
)
def test_query_scans_once_with_predicate_pushdown_and_column_pruning(
    plan, question, pushed, columns
):
    formatted_plan = plan(question.answer, "disk_readings", "formatted")
    assert pushed in formatted_plan
    assert get_scanned_columns(formatted_plan) == {"date", "vault_id", *columns}
    assert (
        len(
            re.findall(
                r"- Scan parquet", formatted_plan.partition("== Initial Plan ==")[0]
            )
        )
        == 1
    )


def test_ranking_applies_partial_limit_before_shuffle(plan):
    assert re.search(
        "WindowGroupLimit .*10, Partial",
        plan(FailureRankingQuery().answer, "disk_readings"),
    )


@pytest.mark.parametrize("function", [cleaning.screen_raw, profiling.quality_report])
def test_cleaning_scans_only_required_columns(plan, function):
    assert get_scanned_columns(plan(function, "smart_raw", "formatted")) == set(
        REQUIRED_COLUMNS
    )


@pytest.mark.parametrize(
    ("function", "table"),
    [
        (cleaning.screen_raw, "smart_raw"),
        (screen_export_lines, "export_lines"),
        (screen_posts, "listener_posts"),
        (screen_messages, "topic_messages"),
        (screen_readings, "disk_readings"),
    ],
)
def test_validation_avoids_shuffles_and_python_udfs(plan, function, table):
    assert not re.search(r"\bExchange|Python", plan(function, table))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2**20, True), (100, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    plan, settings, limit, is_broadcast
):
    def join_disk_counts(readings_df):
        disk_counts_df = readings_df.groupBy("serial_number").agg(count("*"))
        return readings_df.join(
            joins.broadcast_if_small(disk_counts_df), "serial_number"
        )

    settings(
        {BROADCAST_BYTES: str(limit), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert (
        "BroadcastHashJoin" in plan(join_disk_counts, "disk_readings")
    ) == is_broadcast
