"""Table-level and column-level data quality profiles of the raw export. Each profile takes a single pass."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, trim, when

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions import text as spelling
from vaultpulse.functions.readings import is_header
from vaultpulse.operators.columns import (
    aggregate_columns,
    unpivot_non_null,
    column_names_array,
    group_by_column_name,
    trimmed,
)
from vaultpulse.operators.screening import accepted
from vaultpulse.plans.raw.cleaning import is_complete, screen_raw
from vaultpulse.schema import HOURS, LEADING_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS
from vaultpulse.sources.tables import read_table

log = logging.getLogger(__name__)


def _quality_checks() -> dict[str, Column]:
    vault_id, hours = col("vault_id"), col(HOURS)
    return {
        **{f"missing_{name}": col(name) == "" for name in LEADING_COLUMNS},
        "missing_hours": hours == "",
        "header_rows": is_header(),
        "dash_serials": col("serial_number").contains("-"),
        "vault_not_integer": (vault_id != "") & ~vault_id.rlike(spelling.INT_PATTERN),
        "low_hours": hours.rlike(spelling.BELOW_ONE_PATTERN),
        "fractional_hours": hours.rlike(spelling.FRACTIONAL_PATTERN),
    }


def quality_report(raw: DataFrame) -> DataFrame:
    """Count quality issues in the required columns, 'before' and 'after' dropping incomplete rows and headers."""
    checks = _quality_checks()
    flagged = trimmed(raw, REQUIRED_COLUMNS).withColumns(
        {"is_complete": is_complete(), **checks}
    )

    def build_stage_sql(name: str, predicate: str) -> str:
        totals_sql = f"count_if({predicate}) AS n_rows, {len(REQUIRED_COLUMNS)} * count_if({predicate}) AS n_cells"
        issue_counts_sql = ", ".join(
            f"count_if({predicate} AND {check}) AS {check}" for check in checks
        )
        return f"struct('{name}' AS stage, {totals_sql}, {issue_counts_sql})"

    return flagged.selectExpr(
        f"inline(array({build_stage_sql('before', 'true')}, {build_stage_sql('after', 'is_complete')}))"
    )


def log_stage_types(raw: DataFrame) -> None:
    """Log the schema of the required columns before and after cleaning."""
    log.info(
        "columns before cleaning: %s",
        schema.dataframe_ddl(raw.select(*REQUIRED_COLUMNS)),
    )
    log.info(
        "columns after cleaning: %s", schema.dataframe_ddl(accepted(screen_raw(raw)))
    )


def null_counts(raw: DataFrame) -> DataFrame:
    """Return one row per column with its counts of null and blank (empty or spaces-only) values."""
    counts = aggregate_columns(
        raw.groupBy(),
        RAW_COLUMNS,
        "column_name",
        n_rows="count(*)",
        n_null="count(*) - count({0})",
        n_blank="count_if(trim({0}) = '')",
    )
    position = array_position(column_names_array(RAW_COLUMNS), col("column_name")).cast(
        "int"
    )
    missing_share = expr("try_divide(n_null + n_blank, n_rows)")
    return counts.select(
        "column_name",
        position.alias("column_no"),
        "n_rows",
        "n_null",
        "n_blank",
        missing_share.alias("missing_share"),
    )


def infer_column_types(raw: DataFrame) -> DataFrame:
    """Return one row per column with its value counts by type and the narrowest type that fits all values."""
    value = col("value")
    unpivoted = unpivot_non_null(
        raw.filter("trim(vault_id) IS DISTINCT FROM 'vault_id'"), RAW_COLUMNS
    )
    count_columns = ("n_integer", "n_decimal", "n_time", "n_other")
    type_index = (
        when(value.rlike(spelling.BIGINT_PATTERN), count_columns.index("n_integer"))
        .when(
            value.rlike(spelling.WIDE_DECIMAL_PATTERN), count_columns.index("n_decimal")
        )
        .when(
            spelling.parse_time(trim(value)).isNotNull(), count_columns.index("n_time")
        )
        .when(trim(value) != "", count_columns.index("n_other"))
    )
    type_counts = (
        unpivoted.filter(value != "").groupBy("place", type_index.alias("kind")).count()
    )
    count_exprs = (
        expr(f"sum(if(kind = {index}, count, 0)) AS {name}")
        for index, name in enumerate(count_columns)
    )
    inferred_type_sql = """
        CASE WHEN n_integer + n_decimal + n_time + n_other = 0 THEN 'empty'
             WHEN n_decimal + n_time + n_other = 0 THEN 'bigint'
             WHEN n_time + n_other = 0 THEN 'double'
             WHEN n_integer + n_decimal + n_other = 0 THEN 'timestamp'
             ELSE 'string' END
    """
    return (
        group_by_column_name(type_counts, RAW_COLUMNS, "column_name")
        .agg(*count_exprs)
        .withColumn("inferred_type", expr(inferred_type_sql))
    )


@query
def raw_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the quality of the raw export before and after incomplete rows and headers are dropped."""
    raw = read_table(spark, tables, "smart_raw")
    log_stage_types(raw)
    return quality_report(raw)


@query
def raw_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the missing values in each raw column, to see which attributes are usable."""
    return null_counts(read_table(spark, tables, "smart_raw"))


@query
def raw_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """Report the inferred type of each raw column, and how many values prevent a narrower type."""
    return infer_column_types(read_table(spark, tables, "smart_raw"))
