import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support.rows import assert_rows_equal, assert_tables_equal, frame
from vaultpulse.llm import open_cells
from vaultpulse.llm.arrays import lengths_to_offsets, mix64
from vaultpulse.llm.components import connected_components
from vaultpulse.llm.near_dedup import drop_near_copies, near_duplicate_groups
from vaultpulse.llm.set_sketch import (
    BASE,
    RATE,
    joint_estimate,
    merge,
    shingle_sets,
    sketch,
)
from vaultpulse.session import BROADCAST_BYTES


def shingles(text):
    words = words_of(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(texts):
    sets = [shingles(text) for text in texts]
    pairs = itertools.combinations(enumerate(sets), 2)
    roots = reference_components(
        range(len(sets)),
        (
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= 75 * len(a | b)
        ),
    )
    return [
        (doc_id, len(sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def sketches(*ranges, registers=2048):
    elements = mix64(np.concatenate([np.array(values, np.uint64) for values in ranges]))
    return sketch(
        elements, lengths_to_offsets([len(values) for values in ranges]), registers
    )


def test_hashed_shingle_sets_preserve_sizes_and_intersections():
    texts = [
        "",
        "a",
        "A",
        "a a",
        "a b c d",
        "a b c d e",
        "x a b c d e",
        "a " * 9,
        " ",
        "É b",
        "é b",
        "b a",
    ]
    elements, offsets = shingle_sets(pa.array(texts), 5)
    hashed = [set(part) for part in np.split(elements, offsets[1:-1])]
    assert np.diff(offsets).tolist() == [len(shingles(text)) for text in texts]
    for (a, hashes_a), (b, hashes_b) in itertools.combinations(zip(texts, hashed), 2):
        assert len(hashes_a & hashes_b) == len(shingles(a) & shingles(b))


def test_merged_sketches_equal_sketch_of_union():
    first, second, singleton, empty, union = sketches(
        range(600), range(400, 5000), [5000], [], range(5001)
    )
    assert np.array_equal(merge(merge(first, second), merge(singleton, empty)), union)


@pytest.mark.parametrize("size", [1, 30, 100_000])
def test_registers_estimate_set_cardinality(size):
    (registers,) = sketches(range(size))
    assert 1 / (RATE * np.mean(BASE ** -registers.astype(float))) == pytest.approx(
        size, rel=0.1
    )


@pytest.mark.parametrize(
    "second",
    [range(1000), range(100, 1100), range(750), range(500, 3000), range(1000, 1010)],
)
def test_joint_estimate_approximates_jaccard_and_rejects_only_dissimilar_pairs(second):
    registers = sketches(range(1000), second)
    jaccard = len(set(range(1000)) & set(second)) / len(set(range(1000)) | set(second))
    estimate, evidence = joint_estimate(
        registers[:1], registers[1:], np.array([1000]), np.array([len(second)]), 0.75
    )
    assert estimate[0] == pytest.approx(jaccard, abs=0.03)
    assert (evidence[0] <= 16) == (jaccard >= 0.75)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*itertools.pairwise(path), *((700, node) for node in range(600, 800))]
    edges += [(rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(250)]
    expected = [
        (node, root)
        for node, root in reference_components(range(800), edges).items()
        if node != root
    ]
    assert_rows_equal(
        connected_components(frame(spark, "a bigint, b bigint", edges).repartition(4)),
        expected,
    )


def test_intersection_sizes_handle_many_distinct_elements():
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(20_000), size)) for size in (9000, 1, 12_000, 500, 9000)
    ]
    overlaps = open_cells.intersection_sizes(
        np.array([*itertools.chain(*sets)]), np.array([len(s) for s in sets]), 3
    )
    assert all(
        overlaps[i, j] == len(sets[i] & sets[j])
        for i in range(3)
        for j in range(5)
        if i != j
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "block_shingles"),
    [(2**20, open_cells.BLOCK_SHINGLES), (0, 2000)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, settings, monkeypatch, broadcast_bytes, block_shingles
):
    monkeypatch.setattr(open_cells, "BLOCK_SHINGLES", block_shingles)
    generator = TextGenerator()
    base = generator.text(100)
    passage = generator.text(60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    texts += [
        generator.edited(base, generator.random.choice([1, 2, 2, 2, 3, 3]))
        for _ in range(120)
    ]
    texts += [
        f"{passage} {generator.text(generator.random.randrange(5, 40))}"
        for _ in range(100)
    ]
    texts += itertools.accumulate(
        range(15),
        lambda text, _: generator.edited(text, 2),
        initial=generator.text(100),
    )
    texts += [long_text := generator.text(30_000), generator.edited(long_text, 300)]
    generator.random.shuffle(texts)
    settings({BROADCAST_BYTES: str(broadcast_bytes)})
    assert_rows_equal(
        near_duplicate_groups(documents(spark, enumerate(texts))),
        reference_near_dedup(texts),
    )


def test_large_groups_and_shared_passages_need_only_pivot_comparisons(
    spark, monkeypatch
):
    generator = TextGenerator()
    tiled_row_counts = []
    original_tiles = open_cells._tiles

    def spy_tiles(members):
        tiled_row_counts.append(members.count())
        return original_tiles(members)

    monkeypatch.setattr(open_cells, "_tiles", spy_tiles)
    base = generator.text(150)
    passage = generator.text(60)
    texts = [*[base] * 1000, *(generator.edited(base, 1) for _ in range(1500))]
    texts += [f"{passage} {generator.text(40)}" for _ in range(1500)]
    assert (
        near_duplicate_groups(documents(spark, enumerate(texts))).filter("kept").count()
        == 1501
    )
    assert tiled_row_counts == [0]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = TextGenerator().text(100)
    expected = [(1, text), (None, text), (3, None), (4, None), (5, "alone")]
    duplicates = [(1, text), (2, f"{text} more"), (2, f"{text} more"), (6, "ALONE")]
    docs = with_conflicting_columns(documents(spark, expected + duplicates))
    assert_tables_equal(
        drop_near_copies(docs), with_conflicting_columns(documents(spark, expected))
    )
