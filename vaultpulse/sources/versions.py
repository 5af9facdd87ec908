"""Version discovery for versioned tables. A version is committed once Spark writes its `_SUCCESS` marker."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

from vaultpulse.sources import storage

_COMMITTED_VERSION_PATTERN = re.compile(
    r"/(version=(\d+)-(changes|full)-\w+)/_SUCCESS$"
)
_AMENDMENT_PATTERN = re.compile(r"/(version=amended-(\d+)-\w+)/_SUCCESS$")


class Version(NamedTuple):
    batch: int
    is_full: bool
    folder: str


def list_committed_versions(
    spark: SparkSession, folder: str, batch: int | None = None
) -> list[Version]:
    """List committed versions in order, optionally for one batch. A batch's full snapshot sorts after its delta."""
    pattern = "*" if batch is None else f"{batch:010d}-*"
    matches = filter(
        None,
        map(
            _COMMITTED_VERSION_PATTERN.search,
            storage.glob_paths(spark, folder, f"version={pattern}/_SUCCESS"),
        ),
    )
    folder_names = {(int(match[2]), match[3] == "full"): match[1] for match in matches}
    return sorted(
        Version(*key, f"{folder}/{name}") for key, name in folder_names.items()
    )


def list_current_versions(
    spark: SparkSession, folder: str, before_batch: int | None = None
) -> list[Version]:
    """List the latest full snapshot and all subsequent deltas."""
    versions = [
        version
        for version in list_committed_versions(spark, folder)
        if before_batch is None or version.batch < before_batch
    ]
    return versions[
        max(
            (index for index, version in enumerate(versions) if version.is_full),
            default=0,
        ) :
    ]


def list_amendments(spark: SparkSession, folder: str) -> list[Version]:
    """List the amendments, which are numbered independently of batches. Their names sort after all batch versions."""
    matches = filter(
        None,
        map(
            _AMENDMENT_PATTERN.search,
            storage.glob_paths(spark, folder, "version=amended-*/_SUCCESS"),
        ),
    )
    return [Version(int(match[2]), False, f"{folder}/{match[1]}") for match in matches]


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the folder of a table's latest version, or `path` itself if the table is unversioned."""
    versions = list_current_versions(spark, path.rstrip("/"))
    if len(versions) > 1:
        raise ValueError(
            f"{path} is written in increments; read it through the job that writes it"
        )
    return versions[0].folder if versions else path
