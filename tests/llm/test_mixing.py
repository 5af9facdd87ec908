import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support.rows import (
    assert_rows_equal,
    assert_tables_equal,
    group_rows,
    index_by_key,
    records,
)
from vaultpulse.llm.mixing import cycled_weights, named_weights, plan_mix

SOURCE_SIZES = {"A": 3, "Z": 4000, "a": 300, "b": 40, "é": 200, None: 100}


def reference_mix_targets(sizes, weights, word_budget):
    capped = set()
    while True:
        scale = (word_budget - sum(3 * sizes[name] for name in capped)) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        over_cap = {
            name
            for name in sizes.keys() - capped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return {
                name: 3 * size if name in capped else scale * weights[name]
                for name, size in sizes.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    rows = [
        ("w " * rng.randrange(30), source)
        for source, count in SOURCE_SIZES.items()
        for _ in range(count)
    ]
    rows += [*((text, "b") for text in EDGE_CASE_TEXTS), ("", "void")]
    return documents(
        spark,
        [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(rows)],
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, cycled_weights(5, 2, 1), budgets=(0.1, 1.0, 5.0))


@pytest.mark.parametrize("budget", [0.1, 1.0])
def test_source_word_counts_are_within_half_a_document_of_target(docs, plan, budget):
    docs_by_id = index_by_key(docs, "doc_id")
    rows_by_source = group_rows(records(plan.report(budget)), lambda row: row["source"])
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    weights = dict(zip(["A", "Z", "a", "b", "void", "é", None], [5, 2, 1] * 3))
    for source, target in reference_mix_targets(
        sizes, weights, budget * sum(sizes.values())
    ).items():
        assert abs(sum(row["taken"] for row in rows_by_source[source]) - target) <= 15
        for row in rows_by_source[source]:
            assert row["size"] == len(words_of(docs_by_id.pop(row["doc_id"])["text"]))
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
    assert not docs_by_id


def test_smaller_budget_selects_subset_of_larger_budget(plan):
    small_mix, large_mix, capped_mix = (
        index_by_key(plan.report(budget), "doc_id") for budget in plan.budgets
    )
    assert all(
        row["copies"] <= large_mix[doc_id]["copies"]
        for doc_id, row in small_mix.items()
    )
    assert all(row["taken"] == 3 * row["size"] for row in capped_mix.values())
    with pytest.raises(ValueError, match="not 0.5"):
        plan.report(0.5)


def test_apply_matches_reported_copy_counts_and_preserves_columns(docs, plan):
    input_df = with_conflicting_columns(docs)
    mixed_df = plan.apply(input_df)
    assert mixed_df.columns == input_df.columns
    expected_copies = Counter(
        {row["doc_id"]: row["copies"] for row in records(plan.report())}
    )
    assert Counter(row["doc_id"] for row in records(mixed_df)) == expected_copies


def test_mix_is_independent_of_partitioning(docs, plan):
    assert_tables_equal(
        plan_mix(docs.repartition(5), cycled_weights(5, 2, 1)).report(), plan.report()
    )


def test_named_weights_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "a", None, None),
        (1, "a", None, None),
        (None, "b c", None, "x"),
        (2, "d e f g", None, "unnamed"),
    ]
    report = plan_mix(documents(spark, rows), named_weights({None: 3, "x": 1})).report()
    assert_rows_equal(
        report.select("doc_id", "copies"), [(1, 3), (1, 3), (None, 1), (2, 0)]
    )
