"""Decontamination tests using synthetic benchmark items and answers."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support.rows import assert_tables_equal, frame, index_by_key
from vaultpulse.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from vaultpulse.llm.latent_space import (
    TERM_BUCKETS,
    Passages,
    fit_latent_space,
    compute_idf,
)

ITEM_SCHEMA = "item_id bigint, text string"


def find_leaked_items(docs, benchmark, config=LeakSearchConfig()):
    rows = index_by_key(find_leaks(docs, benchmark, config), "doc_id")
    return {
        doc_id: {leak["item_id"] for leak in row["leaks"]}
        for doc_id, row in rows.items()
        if row["leaks"]
    }


def build_unit_vectors(texts, idf, terms):
    passages = Passages.of(texts)
    rows = (passages.halves[start : start + 2].ravel() for start in passages.first_half)
    vectors = (np.bincount(row, minlength=TERM_BUCKETS) * idf for row in rows)
    return np.array(
        [vector[terms] / (np.linalg.norm(vector) or 1) for vector in vectors]
    )


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(200):
        first, second = (rng.choices("abcd", k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(second) + 1)
        for a in first:
            prev_row, row = row, [0]
            for j, b in enumerate(second):
                row.append(prev_row[j] + 1 if a == b else max(row[-1], prev_row[j + 1]))
        assert lcs_length(first, second) == row[-1]


def test_distributed_svd_approximates_exact_svd(spark):
    text_gen = TextGenerator()
    texts = pa.array(
        ["", *(text_gen.text(text_gen.random.randrange(90)) for _ in range(80))]
    )
    queries = pa.array([text_gen.text(25) for _ in range(12)])
    docs = documents(spark, enumerate(texts.to_pylist()))
    idf, n_passages = compute_idf(docs)
    space = fit_latent_space(docs, queries, idf, n_passages, rank=20, seed=0)
    doc_vectors, query_vectors = (
        build_unit_vectors(batch, idf, space.terms) for batch in (texts, queries)
    )
    assert len(doc_vectors) == n_passages
    assert space.project(Passages.of(texts)) == pytest.approx(
        doc_vectors @ space.basis, abs=1e-5
    )
    assert space.gram_product([texts]) == pytest.approx(
        doc_vectors.T @ doc_vectors @ space.basis, abs=1e-3
    )
    matrix = np.vstack(
        [
            doc_vectors / len(doc_vectors) ** 0.5,
            query_vectors / len(query_vectors) ** 0.5,
        ]
    )
    optimal_energy = (np.linalg.svd(matrix, compute_uv=False)[:20] ** 2).sum()
    assert (
        0.97 * optimal_energy
        < np.linalg.norm(matrix @ space.basis) ** 2
        <= 1.0001 * optimal_energy
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_bytes=40_000)],
    ids=["whole", "in blocks"],
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, search):
    text_gen = TextGenerator()
    items = [text_gen.text(text_gen.random.randrange(12, 60)) for _ in range(300)]

    def pad_with_random_text(item):
        return f"{text_gen.text(text_gen.random.randrange(200))} {item} {text_gen.text(text_gen.random.randrange(200))}"

    texts = [
        pad_with_random_text(item.title().replace(" ", ",\n", 3)) for item in items
    ]
    texts += [
        pad_with_random_text(text_gen.edited(item, len(item.split()) // 5))
        for item in items
    ]
    texts += [pad_with_random_text(" ".join(item.split()[:4])) for item in items]
    leaks = find_leaked_items(
        documents(spark, enumerate(texts)),
        frame(spark, ITEM_SCHEMA, enumerate(items)),
        search,
    )
    assert all(
        doc_id < 600 and item_ids == {doc_id % 300}
        for doc_id, item_ids in leaks.items()
    )
    assert leaks.keys() >= set(range(300))
    assert len(leaks) >= 300 + 0.95 * 300


def test_detects_frequent_item_including_in_long_and_repetitive_documents(spark):
    text_gen = TextGenerator()
    item = text_gen.text(15)
    texts = [
        f"{text_gen.text(doc_id % 40)} {'' if doc_id % 3 else item} {text_gen.text(30)}"
        for doc_id in range(600)
    ]
    docs = documents(
        spark,
        enumerate(
            [
                *texts,
                f"{text_gen.text(300_000)} {item}",
                f"{'zzz ' * 40}{item}{' zzz' * 40}",
            ]
        ),
    )
    assert find_leaked_items(
        docs, frame(spark, ITEM_SCHEMA, [(7, item)])
    ) == dict.fromkeys([*range(0, 601, 3), 601], {7})


def test_large_benchmark_is_searched_one_block_per_task(spark, capsys):
    text_gen = TextGenerator()
    items = [text_gen.text(20) for _ in range(12)]
    docs = with_conflicting_columns(
        documents(spark, [(1, " ".join(items)), (2, " ".join(items)), (3, None)])
    )
    config = LeakSearchConfig(block_bytes=len("".join(items)) // 2 - 1)
    actual = find_leaks(docs, frame(spark, ITEM_SCHEMA, enumerate(items)), config)
    actual.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert actual.columns == docs.columns
    leaks = {
        doc_id: sorted(leak["item_id"] for leak in row["leaks"])
        for doc_id, row in index_by_key(actual, "doc_id").items()
    }
    assert leaks == {1: list(range(12)), 2: list(range(12)), 3: []}


def test_paraphrased_question_is_flagged_only_when_answer_is_present(spark):
    question = "which violet comet circled the frozen harbour of brelmark during the lantern festival"
    paraphrase = "lantern festival time in brelmark, harbour frozen, and circled by a comet, a violet one:"
    docs = documents(
        spark,
        [
            (1, f"{paraphrase} Old Quill."),
            (2, f"{paraphrase} who knows."),
            (3, "Old Quill is a name."),
        ],
    )
    rows = index_by_key(
        find_leaks(
            docs,
            frame(spark, f"{ITEM_SCHEMA}, answer string", [(9, question, "old quill")]),
        ),
        "doc_id",
    )
    actual = [
        (doc_id, leak["item_id"], leak["by_answer"])
        for doc_id, row in rows.items()
        for leak in row["leaks"]
    ]
    assert actual == [(1, 9, True)]


def test_detects_excerpt_of_long_item(spark):
    text_gen = TextGenerator()
    item_words = text_gen.words(600)
    docs = documents(
        spark,
        [
            (1, " ".join(text_gen.words(50) + item_words[200:270])),
            (2, text_gen.text(500)),
        ],
    )
    assert find_leaked_items(
        docs, frame(spark, ITEM_SCHEMA, [(0, " ".join(item_words))])
    ) == {1: {0}}


@pytest.mark.parametrize("has_items", [True, False])
def test_handles_edge_case_rows_in_documents_and_benchmark(spark, has_items):
    item = TextGenerator().text(20)
    items = (
        [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "x")]
        if has_items
        else []
    )
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    contaminated = [(20, item), (20, item), (None, item)]
    actual = drop_contaminated(
        with_conflicting_columns(documents(spark, clean + contaminated)),
        frame(spark, ITEM_SCHEMA, items),
    )
    assert_tables_equal(
        actual,
        with_conflicting_columns(
            documents(spark, clean if has_items else clean + contaminated)
        ),
    )
