"""File and folder operations on the file system Spark is configured to use."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vaultpulse.session import job_settings, is_local_session

log = logging.getLogger(__name__)

# Spark and most other readers skip a folder whose name begins with an underscore.
SUPERSEDED = "_superseded"

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
_made: set[str] = set()
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def _path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_escape(path: str) -> str:
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{glob_escape(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    return _get_filesystem_and_path(spark, path)[0].getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that every process resolves it the same way."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(hadoop_path, _path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def write_text_file(spark: SparkSession, folder: str, text: str) -> None:
    """Write a small, uniquely named text file to `folder`. It becomes visible only once fully written."""
    name = uuid.uuid4().hex
    file_system, temp_path = _get_filesystem_and_path(spark, f"{folder}/_{name}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    move(spark, f"{folder}/_{name}", f"{folder}/{name}.txt")


def read_text_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the contents of the files that `write_text_file` wrote to `folder`."""
    contents = []
    for path in glob_paths(spark, folder, "*.txt"):
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        stream = file_system.open(hadoop_path)
        try:
            contents.append(stream.readAllBytes().decode("utf-8"))
        finally:
            stream.close()
    return contents


def unique_folder_name(prefix: str) -> str:
    """Generate a unique folder name and register it as owned by this run, so that it is safe to delete."""
    return register_owned_path(f"{prefix}{uuid.uuid4().hex[:16]}")


def register_owned_path(new_path: str) -> str:
    """Register a uniquely named path as created and owned by this run."""
    _made.add(new_path)
    return new_path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder only if this run owns it."""
    if path not in _made:
        return False
    _made.remove(path)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
    return True


def remove_or_archive(spark: SparkSession, path: str, aside: str) -> None:
    """Delete superseded output if this run owns it; otherwise move it to the archive folder `aside`."""
    if not remove_if_owned(spark, path):
        make_folder(spark, aside)
        move(spark, path, f"{aside}/{path.rpartition('/')[2]}")


def _get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without it."""
    context = spark.sparkContext
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if configured_folder is None and not is_local_session(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_folder
            or _register_exit_cleanup(spark, tempfile.mkdtemp(prefix="vaultpulse-"))
        )
    folder = configured_folder or context.getCheckpointDir()
    if not is_local_session(spark):
        _warn_if_local(spark, folder)
    return folder


@cache
def _warn_if_local(spark: SparkSession, folder: str) -> None:
    if is_local(spark, folder):
        log.warning(
            "the shared folder %s is a local path; every executor must have it mounted",
            folder,
        )


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on shared storage that is deleted when the application or enclosing `scratch` block exits."""
    folder = unique_folder_name(f"{_get_shared_folder(spark).rstrip('/')}/{purpose}-")
    _scratch_folders.get([]).append(folder)
    return _register_exit_cleanup(spark, folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the work folders and staged tables that this thread created within the block."""
    token = _scratch_folders.set(folders := [])
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            remove_if_owned(spark, folder)


def _register_exit_cleanup(spark: SparkSession, new_folder: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, new_folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return new_folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, so that they are computed once and survive executor loss."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet. Prefer this to `checkpointed` for large data: it is far smaller and allows pruning."""
    spark = rows.sparkSession
    folder = f"{create_work_folder(spark, 'staged')}/rows"
    with job_settings(spark):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialise_with_metrics(
    rows: DataFrame, materialise: Callable[[DataFrame], DataFrame], **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `rows` with `checkpointed` or `staged`, and return them with `aggregates` computed in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialised_df, observation.get
