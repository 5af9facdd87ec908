"""Print command results to the terminal or write them as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultpulse.cli.commands import option
from vaultpulse.sources.csv_files import replace_csv

OUTPUT_OPTIONS = (
    option(
        "--save",
        "write all rows as plain CSV to this folder instead of printing some",
        metavar="FOLDER",
    ),
    option("--rows", "how many rows to print", type=int, default=20),
)


def deliver(df: DataFrame, output_path: str | None, n_rows: int) -> None:
    if output_path is None:
        df.show(n_rows, truncate=60)
    else:
        replace_csv(df, output_path)
