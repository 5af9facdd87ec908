"""Compressed token shards with random access to individual documents.

A shard is a seekable Zstandard file with one frame of little-endian token ids per document, plus a metadata
frame of document ids. Decompressing the shards in sequence yields the token stream in `doc_id` order.
The Parquet table `manifest` lists the valid shards. Spark commits it last, so a lost or retried task, or a
failed write, leaves at worst orphaned files.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, xxhash64

from vaultpulse.llm.arrays import to_binary_array, lengths_to_offsets
from vaultpulse.llm.documents import sanitize_text
from vaultpulse.llm.files import resolve_folder
from vaultpulse.llm.seekable import SeekableReader, SeekableWriter
from vaultpulse.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    chunk_slices,
    map_batches,
)
from vaultpulse.llm.tokenizing import TextEncoder
from vaultpulse.sources.batch_table import BatchTable
from vaultpulse.sources.storage import qualify_path

_SHARD_SCHEMA = "part int, file string, first_id bigint, last_id bigint, n_docs bigint, n_tokens bigint, id_bytes int"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Each distinct word is encoded once per chunk, so larger chunks save more work.
_ENCODING_BYTES = 12 * 2**20
_DOCS_PER_SHARD = 2**20


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    encoder: TextEncoder
    end_id: int
    shard_tokens: int
    level: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(
            "<u2" if max(self.encoder.n_ids, self.end_id + 1) <= 2**16 else "<u4"
        )

    def write(self, batches: Batches) -> Iterator[Columns]:
        documents = self._documents(batches)
        for part, first_doc in enumerate(documents):
            yield [
                [value]
                for value in (part, *self._write_shard(chain([first_doc], documents)))
            ]

    def _documents(self, batches: Batches) -> Iterator[tuple[int | None, bytes]]:
        eos_bytes = np.array(self.end_id, self.dtype).tobytes()
        for batch in batches:
            for chunk in chunk_slices(batch["text"], size=_ENCODING_BYTES):
                encoded = self.encoder.encode(batch["text"][chunk], self.dtype)
                yield from zip(
                    batch["doc_id"][chunk].to_pylist(),
                    (ids.tobytes() + eos_bytes for ids in encoded),
                )

    def _write_shard(self, documents: Iterator[tuple[int | None, bytes]]) -> tuple:
        """Write documents until the shard is full and return its manifest fields."""
        file_system, folder = resolve_folder(self.folder)
        name = f"tokens-{uuid.uuid4().hex}.zst"
        doc_ids = []
        n_tokens = 0
        with file_system.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            writer = SeekableWriter(file, self.level)
            for doc_id, content in documents:
                writer.add_frame(content)
                doc_ids.append(doc_id)
                n_tokens += len(content) // self.dtype.itemsize
                if n_tokens >= self.shard_tokens or len(doc_ids) == _DOCS_PER_SHARD:
                    break
            # Null ids sort last, so the metadata frame can omit them without misaligning the others.
            non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
            writer.add_note(np.array(non_null_ids, "<i8").tobytes())
            writer.finish()
        return (
            name,
            min(non_null_ids, default=None),
            max(non_null_ids, default=None),
            len(doc_ids),
            n_tokens,
            self.dtype.itemsize,
        )


def _manifest_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/manifest", f"task int, {_SHARD_SCHEMA}")


def has_token_shards(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a completed write."""
    return _manifest_table(spark, folder).next_batch() > 0


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = 2**28,
    level: int = 1,
) -> None:
    """Tokenize each row's text, append `end_id`, and write the token ids in ascending `doc_id` order.

    `folder` must be accessible to all executors, on a file system that PyArrow supports. A failed write can be
    retried, but a completed one is never overwritten. Null or empty text produces only `end_id`. Rows with
    duplicate ids are all written, ordered by text hash, and rows with a null id come last.
    """
    spark = docs_df.sparkSession
    if has_token_shards(spark, folder):
        raise ValueError(f"{folder} already holds token shards")
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    writer = _ShardWriter(
        qualify_path(spark, folder), encoder, end_id, shard_tokens, level
    )
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = map_batches(sorted_df, _SHARD_SCHEMA, writer.write)
    _manifest_table(spark, folder).replace(
        shards_df.select(spark_partition_id().alias("task"), "*"), 0
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with its index (`shard`) and its offset in the token stream (`start`)."""
    if not has_token_shards(spark, folder):
        raise ValueError(f"{folder} holds no complete token shards")
    window = Window.orderBy("task", "part")
    position_cols = {
        "shard": row_number().over(window) - 1,
        "start": F.sum("n_tokens").over(window) - col("n_tokens"),
    }
    return (
        _manifest_table(spark, folder)
        .read()
        .withColumns(position_cols)
        .drop("task", "part")
    )


def _read_token_shard(
    folder: str, shard: dict, requested_ids: np.ndarray | None
) -> Iterator[Columns]:
    file_system, path = resolve_folder(folder)
    with file_system.open_input_file(f"{path}/{shard['file']}") as file:
        reader = SeekableReader(file)
        non_null_ids = np.frombuffer(reader.note(shard["n_docs"]), "<i8")
        doc_ids = pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(shard["n_docs"] - len(non_null_ids), pa.int64()),
            ]
        )
        lengths = reader.sizes[:-1] // shard["id_bytes"]
        starts = shard["start"] + lengths_to_offsets(lengths)
        selected_frames = (
            np.arange(len(lengths))
            if requested_ids is None
            else np.flatnonzero(np.isin(non_null_ids, requested_ids))
        )
        for frames in np.split(
            selected_frames,
            np.flatnonzero(
                np.diff(reader.sizes[selected_frames].cumsum() // CHUNK_BYTES)
            )
            + 1,
        ):
            ids = np.frombuffer(
                b"".join(map(reader.frame, frames.tolist())), f"<u{shard['id_bytes']}"
            ).astype("<u4")
            yield doc_ids.take(frames), starts[frames], lengths[
                frames
            ], to_binary_array(ids, lengths_to_offsets(lengths[frames]))


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return one row per document: `doc_id`, token offset `start`, `n_tokens`, and `ids` as little-endian uint32.

    If `doc_ids` is given, only the relevant shards are opened and only the matching frames are decompressed.
    A frame checksum mismatch fails the read.
    """
    shards_df = read_manifest(spark, folder)
    location = qualify_path(spark, folder)
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def should_read_shard(shard: dict) -> bool:
        if requested_ids is None or shard["first_id"] is None:
            return requested_ids is None
        return requested_ids.searchsorted(
            shard["first_id"]
        ) < requested_ids.searchsorted(shard["last_id"], "right")

    def read_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for shard in filter(should_read_shard, batch.to_pylist()):
                yield from _read_token_shard(location, shard, requested_ids)

    return map_batches(
        shards_df.repartition(max(shards_df.count(), 1)), _DOCUMENT_SCHEMA, read_shards
    )
