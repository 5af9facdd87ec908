"""Quality classifier tests. The low-quality text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support.rows import assert_rows_equal, frame, records
from vaultpulse.llm.boosted_trees import BoostingConfig, fit_boosted_trees
from vaultpulse.llm.quality import fit_quality_classifier, text_statistics

LABEL_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: f"{text[:20]} " * 30,
]


def test_boosted_trees_learn_xor_and_match_per_sample_traversal():
    samples = np.random.default_rng(0).random((3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)).astype(int)
    forest = fit_boosted_trees(
        samples[:2000], labels[:2000], BoostingConfig(trees=30, depth=3)
    )
    probabilities = forest.probabilities(samples[2000:])
    assert np.mean((probabilities >= 0.5) == labels[2000:]) > 0.97
    for sample, probability in zip(samples[2000:2050], probabilities):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_expected_values():
    actual = {
        name: values[1]
        for name, values in text_statistics(
            pa.array(["x y", "Ab Ab 12.\nAb Ab 12."])
        ).items()
    }
    expected = {
        "n_words": 6,
        "n_lines": 2,
        "longest_word": 3,
        "digit_share": 4 / 19,
        "ended_line_share": 1,
    }
    expected |= {"repeated_word_share": 4 / 6, "top_word_share": 4 / 6}
    expected |= {"repeated_word_pair_share": 2 / 6, "repeated_line_share": 1 / 2}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, TextGenerator().text(50), "")]
    batch_stats = text_statistics(pa.array(texts))
    for index, text in enumerate(texts):
        single_stats = {
            name: values[0]
            for name, values in text_statistics(pa.array([text])).items()
        }
        assert {
            name: values[index] for name, values in batch_stats.items()
        } == pytest.approx(single_stats)


def test_classifier_detects_held_out_low_quality_text(spark):
    generator = TextGenerator()
    texts = [generator.text(generator.random.randrange(20, 200)) for _ in range(600)]
    rows = [
        (doc_id, text if doc_id % 4 else TEXT_CORRUPTIONS[doc_id % 3](text))
        for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], *((None, text) for text in EDGE_CASE_TEXTS)])
    )
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    scored = records(
        fit_quality_classifier(
            docs, frame(spark, LABEL_SCHEMA, labels), max_rows=300
        ).score(docs)
    )
    assert len(scored) == docs.count()
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored
    )
    held_out = [row for row in scored if (row["doc_id"] or 0) >= 400]
    assert (
        np.mean([row["predicted"] == (row["doc_id"] % 4 > 0) for row in held_out])
        > 0.97
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    scored = fit_quality_classifier(docs, frame(spark, LABEL_SCHEMA, [])).score(docs)
    assert_rows_equal(scored.select("score", "predicted"), [(0.5, 1)] * 2)
