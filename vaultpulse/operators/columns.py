"""Column helpers for expensive expressions and wide tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, inline, lit, split, struct


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, such as a parsed line, evaluating each only once per row.

    Catalyst would otherwise inline their expressions into every downstream filter that references them.
    It does not push those filters through a generator, so a single-row generator acts as a barrier.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    struct_array = array(struct(*(expr.alias(name) for name, expr in columns.items())))
    return rows.select(*passthrough_cols, inline(struct_array))


def trimmed(
    rows: DataFrame, col_names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Select `col_names` trimmed, with nulls replaced by empty strings, and `passthrough_cols` unchanged."""
    return rows.selectExpr(
        *(f"coalesce(trim({name}), '') AS {name}" for name in col_names),
        *passthrough_cols,
    )


def column_names_array(col_names: Sequence[str]) -> Column:
    """Return the column names as a constant array."""
    return split(lit(",".join(col_names)), ",")


def aggregate_columns(
    grouped: GroupedData, col_names: Sequence[str], label_col: str, **agg_templates: str
) -> DataFrame:
    """Apply the same aggregates to many columns in one pass, returning one row per group and column.

    Each template is a SQL expression with `{0}` as the column placeholder, and `label_col` holds the
    column name. Unpivoting after the aggregation avoids multiplying the input rows.
    """

    def build_summary_sql(name: str) -> str:
        fields = (
            f"{template.format(name)} AS {alias}"
            for alias, template in agg_templates.items()
        )
        return f"struct('{name}' AS {label_col}, {', '.join(fields)})"

    wide_df = grouped.agg(
        F.expr(f"array({', '.join(map(build_summary_sql, col_names))}) AS _summaries")
    )
    return wide_df.selectExpr("* EXCEPT (_summaries)", "inline(_summaries)")


def unpivot_non_null(
    rows: DataFrame, col_names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot `col_names` into one row per non-null `value`, with the source column's index in `place`.

    For complex aggregates, prefer this to `aggregate_columns`, whose generated code grows with every column.
    """
    unpivoted_df = rows.selectExpr(
        *passthrough_cols,
        f"posexplode(array({', '.join(col_names)})) AS (place, value)",
    )
    return unpivoted_df.filter("value IS NOT NULL")


def group_by_column_name(
    totals_df: DataFrame, col_names: Sequence[str], label_col: str
) -> GroupedData:
    """Group aggregated `unpivot_non_null` output by column name, including columns that had no values."""
    indices_df = totals_df.sparkSession.range(
        len(col_names), numPartitions=1
    ).selectExpr("int(id) AS place")
    return totals_df.unionByName(indices_df, allowMissingColumns=True).groupBy(
        get(column_names_array(col_names), "place").alias(label_col)
    )
