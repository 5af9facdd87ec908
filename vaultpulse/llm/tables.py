"""Read the Parquet tables of a corpus with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultpulse.sources.storage import size_in_bytes
from vaultpulse.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Default Parquet row group size. Spark reads each row group in a single task.
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 2**20


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(tables, name))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from a single small file, which would otherwise be processed on one core."""
    spark, files = df.sparkSession, df.inputFiles()
    if (
        len(files) != 1
        or not 2 * _MIN_TASK_BYTES
        <= (size := size_in_bytes(spark, files[0]))
        <= _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(
        min(size // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism)
    )
