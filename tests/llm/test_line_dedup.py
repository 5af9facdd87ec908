import random

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support.rows import assert_rows_equal, index_by_key
from vaultpulse.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(texts, window_size):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines = text.split("\n") if text else []
        non_blank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\x0b\x0c\r"))
        ]
        removed_indices = set()
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(*non_blank_lines[start : start + window_size])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text and deduped_text, len(lines), len(removed_indices)


@pytest.mark.parametrize("size", [1, 3])
def test_duplicate_window_removal_matches_sequential_reference(spark, size):
    rng = random.Random(0)
    lines = [*"abcdefgh", "", " ", " a\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)),
    ]
    texts.append("\n".join(str(i % 30_000) for i in range(50_000)))
    actual = remove_repeated_lines(documents(spark, enumerate(texts)), size)
    assert_rows_equal(
        actual.select("doc_id", "text", "n_lines", "n_removed"),
        reference_line_dedup(texts, size),
    )


def test_overlapping_windows_merge_into_spans(spark):
    docs = documents(
        spark, [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\na\nb\nz\nb\nc\nd")]
    )
    second_doc = index_by_key(remove_repeated_lines(docs), "doc_id")[2]
    assert second_doc["text"] == "x\ny\na\nb\nz"
    assert second_doc["removed"] == [{"first": 1, "last": 5}, {"first": 10, "last": 12}]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = "a\nb\nc"
    actual = remove_repeated_lines(
        with_conflicting_columns(documents(spark, [(None, text), (5, text), (5, text)]))
    )
    assert_rows_equal(
        actual.select("doc_id", "text"), [(None, ""), (5, text), (5, text)]
    )
    assert {row[name] for row in actual.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
