import hashlib
import re

import pytest
from pyspark.sql.functions import col, sha2

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.rows import assert_rows_equal, assert_tables_equal, group_rows
from vaultpulse.llm.exact_dedup import (
    FILTER_BLOCKS,
    DuplicateBloomFilter,
    drop_exact_copies,
    exact_groups,
)


def digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).hexdigest()


@pytest.mark.parametrize("blocks", [FILTER_BLOCKS, 7, 1])
def test_finds_all_duplicate_groups_regardless_of_bloom_filter_saturation(
    spark, blocks
):
    text_variants = ["a b", "a  b", "a\tb", "a \r\n\x0b\x0cb", "a b ", "A b", " "]
    duplicates = [
        f"{size} {group_id}"
        for size in range(1, 9)
        for group_id in range(20)
        for _ in range(size)
    ]
    texts = [*EDGE_CASE_TEXTS, *text_variants, *duplicates]
    groups = group_rows(enumerate(texts), lambda row: digest(row[1]))
    expected = [
        (i, rows[0][0], len(rows), i == rows[0][0], key)
        for key, rows in groups.items()
        for i, _ in rows
    ]
    assert_rows_equal(
        exact_groups(documents(spark, enumerate(texts)), blocks), expected
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    df = spark.range(20_000).select(
        sha2((col("id") % 19_000).cast("string"), 256).alias("digest")
    )
    unique_df, candidates_df = DuplicateBloomFilter.build(
        df, "digest", 20_000, FILTER_BLOCKS
    ).split(df, "digest")
    assert 2_000 <= candidates_df.count() == 20_000 - unique_df.count() < 3_500


def test_handles_null_and_duplicate_ids(spark):
    docs = documents(spark, [(None, "a"), (2, "a"), (2, "a"), (None, "b")])
    expected = [
        (None, 2, 3, False),
        (2, 2, 3, True),
        (2, 2, 3, True),
        (None, None, 1, True),
    ]
    assert_rows_equal(exact_groups(docs).drop("text_sha256"), expected)


def test_deduplication_keeps_one_complete_row_per_text(spark):
    expected = [(2, "a  b"), (None, "c"), (4, None), (6, "d")]
    docs = with_conflicting_columns(
        documents(spark, [*expected, (None, "a b"), (3, "a b"), (2, "a  b"), (5, "")])
    )
    assert_tables_equal(
        drop_exact_copies(docs), with_conflicting_columns(documents(spark, expected))
    )


def test_query_plan_has_no_python_udfs(spark, capsys):
    exact_groups(documents(spark, [(1, "a")])).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
