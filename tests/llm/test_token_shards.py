"""Tokenization and token shard tests. All file corruption is simulated."""

import io
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support.rows import assert_rows_equal, records
from vaultpulse.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from vaultpulse.llm.token_shards import (
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from vaultpulse.llm.tokenizing import TextEncoder, default_tokenizer_path


def reference_token_ids(path, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def build_seekable_file(*frames):
    writer = SeekableWriter(buffer := io.BytesIO(), level=1)
    for frame in frames:
        writer.add_frame(frame)
    writer.add_note(b"note")
    writer.finish()
    return buffer.getvalue()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    path = default_tokenizer_path(name)
    fragments = [
        *"   \n\n\t\r\x1c\x85\xa0 　  aé…語🙂1.'",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    encoder = TextEncoder(Path(path).read_text())
    for batch in (texts, [""], [" "]):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(batch), np.dtype("<u2"))
        ] == reference_token_ids(path, batch)


def test_seekable_file_is_valid_zstandard():
    compressed = build_seekable_file(b"one", b"two" * 1000)
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
        == b"one" + b"two" * 1000
    )
    reader = SeekableReader(io.BytesIO(compressed))
    assert (reader.frame(1), reader.frame(0), reader.note(2)) == (
        b"two" * 1000,
        b"one",
        b"note",
    )


def test_corruption_is_detected_and_intact_frames_remain_readable():
    compressed = build_seekable_file(b"one", b"two")
    reader = SeekableReader(
        io.BytesIO(compressed.replace(b"one", b"owe").replace(b"note", b"nose"))
    )
    assert reader.frame(1) == b"two"
    for read in (
        lambda: reader.frame(0),
        lambda: reader.note(2),
        lambda: SeekableReader(io.BytesIO(compressed[:-1])),
    ):
        with pytest.raises(CorruptFileError):
            read()


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_shard_round_trip_preserves_token_ids_and_order(
    spark, folder, settings, end_id
):
    generator = TextGenerator("south")
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generator.text(40) for _ in range(200)),
                generator.text(100_000),
            ],
            start=-5,
        )
    )
    rows += [(900, "twice"), (900, "twice"), (None, "last")]
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_shards(
        docs, folder, default_tokenizer_path(), end_id, shard_tokens=2000
    )

    expected, token_stream = [], []
    for (doc_id, _), ids in zip(
        rows,
        reference_token_ids(default_tokenizer_path(), [text or "" for _, text in rows]),
    ):
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(ids) + 1,
                np.array([*ids, end_id], "<u4").tobytes(),
            )
        )
        token_stream += [*ids, end_id]
    assert_rows_equal(read_token_shards(spark, folder), expected)
    shards = records(read_manifest(spark, folder).orderBy("shard"))
    compressed = b"".join(
        (Path(folder) / shard["file"]).read_bytes() for shard in shards
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(shards) > 8
    assert (
        np.frombuffer(decompressed, f"<u{shards[0]['id_bytes']}").tolist()
        == token_stream
    )


def test_reads_only_requested_documents(spark, folder):
    write_token_shards(
        documents(spark, [(n, "a b c") for n in range(6)]),
        folder,
        default_tokenizer_path(),
        shard_tokens=12,
    )
    first_shard, second_shard = (
        Path(folder) / shard["file"]
        for shard in records(read_manifest(spark, folder).orderBy("shard"))
    )
    first_shard.write_bytes(b"")
    second_shard.write_bytes(b"\0" + second_shard.read_bytes()[1:])
    assert_rows_equal(
        read_token_shards(spark, folder, [4, 99]).drop("ids"), [(4, 16, 4)]
    )
    with pytest.raises(Exception, match="frame 0 cannot be decompressed"):
        read_token_shards(spark, folder, [3]).collect()


def test_failed_write_is_retryable_and_completed_write_is_not_overwritten(
    spark, folder
):
    docs = documents(spark, [(doc_id, "a b c") for doc_id in range(3)])
    with pytest.raises(Exception, match="lost"):
        write_token_shards(
            docs.selectExpr("doc_id", "raise_error('lost') AS text"),
            folder,
            default_tokenizer_path(),
        )
    with pytest.raises(ValueError, match="no complete token shards"):
        read_token_shards(spark, folder)
    write_token_shards(docs, folder, default_tokenizer_path())
    with pytest.raises(ValueError, match="already holds"):
        write_token_shards(docs.limit(1), folder, default_tokenizer_path())
    assert_rows_equal(
        read_token_shards(spark, folder).drop("ids"), [(0, 0, 4), (1, 4, 4), (2, 8, 4)]
    )
