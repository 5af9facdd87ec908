"""Two-pass exact deduplication using a Bloom filter of the hashes that occur more than once.

The first pass builds the filter. In the second, rows not in the filter are guaranteed unique and skip the
shuffle; only the remaining candidates are shuffled and compared by SHA-256. Texts are duplicates if they
are identical after collapsing each run of whitespace to a single space.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    count,
    lit,
    min_by,
    pmod,
    regexp_replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from vaultpulse.llm.documents import (
    WHITESPACE_PATTERN,
    sanitize_text,
    unique_column_name,
)
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.sources.storage import checkpointed, materialise_with_metrics, staged

# Sized for about 30 million duplicated texts. Beyond that, false positives add shuffle but do not change results.
FILTER_BLOCKS = 2**22
_ROWS_PER_BLOCK = 2
_BITS_PER_HASH = 3


def text_digest() -> Column:
    # Skip single spaces: they need no replacement and are by far the most common whitespace.
    return sha2(
        regexp_replace(
            sanitize_text(), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        ),
        256,
    )


def _block(digest: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(digest), lit(n_blocks))


def _bloom_mask(digest: Column) -> Column:
    positions = (F.hash(digest, lit(seed)) for seed in range(_BITS_PER_HASH))
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A blocked Bloom filter with one row per 64-bit block. `blocks` caps the row count and so the broadcast size."""

    bits: DataFrame
    blocks: int

    @classmethod
    def build(
        cls, df: DataFrame, digest_col: str, n_rows: int, max_blocks: int
    ) -> DuplicateBloomFilter:
        """Find the bits set by multiple rows in a filter sized for `n_rows`, then merge them into `max_blocks`.

        OR and XOR identify the bits set an even number of times. If counting those twice and the others once
        matches a block's total bit count, they are exactly its duplicate bits. Otherwise any set bit may be one.
        """
        required_blocks = n_rows // _ROWS_PER_BLOCK + 1
        n_blocks = min(required_blocks, max_blocks)
        block_id = _block(col(digest_col), required_blocks // n_blocks * n_blocks)
        masks = df.select(
            block_id.alias("block"), _bloom_mask(col(digest_col)).alias("mask")
        )
        set_bits = bit_or("mask")
        even_bits = set_bits.bitwiseXOR(bit_xor("mask"))
        at_most_twice = F.sum(bit_count("mask")) == bit_count(set_bits) + bit_count(
            even_bits
        )
        duplicate_bits = masks.groupBy("block").agg(
            when(at_most_twice, even_bits).otherwise(set_bits).alias("bits")
        )
        by_block = duplicate_bits.filter("bits != 0").groupBy(
            (col("block") % n_blocks).alias("block")
        )
        return cls(checkpointed(by_block.agg(bit_or("bits").alias("bits"))), n_blocks)

    def split(self, df: DataFrame, digest_col: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose digest is guaranteed unique and candidate duplicates."""
        block_col = unique_column_name(df, "block")
        bits_col = unique_column_name(df, "bits")
        join_condition = _block(col(digest_col), self.blocks) == col(block_col)
        probed = df.join(
            broadcast(self.bits.toDF(block_col, bits_col)), join_condition, "left"
        )
        mask = _bloom_mask(col(digest_col))
        in_filter = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(~in_filter).drop(block_col, bits_col), probed.filter(
            in_filter
        ).drop(block_col, bits_col)


def exact_groups(docs: DataFrame, filter_blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Group exact duplicates and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Each group keeps its smallest id, or a null id if it has no other. Duplicate rows each count
    towards `group_size` and get the same result.
    """
    digests = docs.select("doc_id", text_digest().alias("text_sha256"))
    digests, metrics = materialise_with_metrics(digests, staged, n_rows=count("*"))
    bloom_filter = DuplicateBloomFilter.build(
        digests, "text_sha256", metrics["n_rows"], filter_blocks
    )
    unique, candidates = bloom_filter.split(digests, "text_sha256")
    groups = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )
    result = singletons.unionByName(
        candidates.join(broadcast_if_small(groups), "text_sha256")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return result.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, filter_blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Deduplicate by text, keeping the one full row with the smallest id (nulls last, ties broken arbitrarily)."""
    digest_col = unique_column_name(docs, "digest")
    df = docs.withColumn(digest_col, text_digest())
    unique, candidates = DuplicateBloomFilter.build(
        df, digest_col, docs.count(), filter_blocks
    ).split(df, digest_col)
    first_row = min_by(struct("*"), struct(col("doc_id").isNull(), "doc_id"))
    deduplicated = (
        candidates.groupBy(digest_col).agg(first_row.alias("first")).select("first.*")
    )
    return unique.union(deduplicated).drop(digest_col)
