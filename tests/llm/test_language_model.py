import itertools
import math
import string
from collections import Counter
from dataclasses import replace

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
from tests.support.rows import assert_rows_equal, index_by_key, records
from vaultpulse.llm.language_model import (
    SUFFIX_BUCKETS,
    TrainingConfig,
    fit_language_model,
    tokenize_with_keys,
)
from vaultpulse.llm.log_bilinear import LogBilinear, build_examples

END = ""


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained = LogBilinear.untrained(
        rng.dirichlet(np.ones(6)), context=2, width=3, seed=0
    )
    return replace(untrained, parameters=rng.normal(0, 0.7, len(untrained.parameters)))


def test_contexts_do_not_cross_sequence_boundaries():
    expected = [[0, 0, 1], [0, 1, 2], [1, 2, 0], [0, 0, 0], [0, 0, 3], [0, 3, 0]]
    assert (
        build_examples(np.array([1, 2, 3]), np.array([0, 2, 2, 3]), context=2).tolist()
        == expected
    )


def test_network_probabilities_sum_to_one_in_every_context(network):
    all_examples = np.array(list(itertools.product(range(6), repeat=3)) * 2)
    assert np.exp(network.log_probabilities(all_examples)).reshape(-1, 6).sum(
        axis=1
    ) == pytest.approx(1, rel=1e-5)


def test_contrastive_loss_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    examples = rng.integers(0, 6, (8, 3))
    noise = rng.integers(0, 6, (2, 5))

    def compute_loss(parameters):
        inputs, positions, outputs, biases = network.parts(parameters)
        total = 0
        for i, (*context, target) in enumerate(examples):
            logits = (
                outputs @ (inputs[context].ravel() @ positions) + biases - math.log(5)
            )
            total += (
                np.logaddexp(0, -logits[target])
                + np.logaddexp(0, logits[noise[i // 4]]).sum()
            )
        return total / len(examples)

    steps = 1e-6 * np.eye(len(network.parameters))
    expected = [
        (
            compute_loss(network.parameters + step)
            - compute_loss(network.parameters - step)
        )
        / 2e-6
        for step in steps
    ]
    assert network.gradient(examples, noise) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("broadcast_words", [2**20, 30, 0])
def test_counts_are_exact_whether_broadcast_or_joined(spark, broadcast_words):
    text_gen = TextGenerator()
    train_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "Ab aB É é", *(text_gen.text(80) for _ in range(30))]
        ),
        (None, "ab"),
        (None, "ab"),
    ]
    eval_rows = [
        *train_rows,
        *((7, text_gen.text(80)) for _ in range(5)),
        (8, text_gen.text(400_000)),
    ]
    counts = Counter(
        token for _, text in train_rows for token in [*words_of(text), END]
    )
    total, expected = counts.total(), []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in [*words_of(text), END]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, base_score)
        )
    model = fit_language_model(
        documents(spark, train_rows),
        TrainingConfig(rounds=1, broadcast_words=broadcast_words),
    )
    actual = model.score(
        with_conflicting_columns(documents(spark, eval_rows))
    ).toArrow()
    assert_rows_equal(actual.drop_columns("score"), expected)
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())


def test_context_improves_held_out_likelihood(spark):
    generators = [TextGenerator("north"), TextGenerator("south")]
    model = fit_language_model(
        documents(
            spark, [(doc_id, generators[doc_id % 2].text(200)) for doc_id in range(200)]
        )
    )
    north_words, south_words = (text_gen.words(300) for text_gen in generators)
    texts = [
        " ".join(north_words + south_words),
        " ".join(itertools.chain(*zip(north_words, south_words))),
    ]
    scores = index_by_key(model.score(documents(spark, enumerate(texts))), "doc_id")
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[0]["score"] - 60 > scores[0]["base_score"] > scores[1]["score"]


def test_word_and_end_token_probabilities_sum_to_one(spark):
    train_words = TextGenerator().words(300)
    config = TrainingConfig(word_classes=5, rounds=0, broadcast_words=20)
    model = fit_language_model(documents(spark, enumerate(train_words)), config)
    oov_tokens, keys = tokenize_with_keys(
        pa.array(
            [f"?{a}{b}" for a, b in itertools.product(string.printable[:94], repeat=2)]
        )
    )
    word_by_suffix_bucket = dict(
        zip(keys % SUFFIX_BUCKETS, oov_tokens.vocabulary.to_pylist())
    )
    assert len(word_by_suffix_bucket) == SUFFIX_BUCKETS
    rows = records(
        model.score(
            documents(
                spark,
                enumerate([END, *set(train_words), *word_by_suffix_bucket.values()]),
            )
        )
    )
    end_prob, *word_and_end_probs = (
        10 ** row["score"] for row in sorted(rows, key=lambda row: row["doc_id"])
    )
    assert end_prob + sum(word_and_end_probs) / end_prob == pytest.approx(1, rel=1e-4)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scores = fit_language_model(documents(spark, [])).score(
        documents(spark, [(1, "a b")])
    )
    assert_rows_equal(scores.drop("score"), [(1, 3, 0, 0, 0.0)])
