"""Text quality classifier using boosted trees over character, word and line statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from vaultpulse.llm.arrays import (
    to_flat_bytes,
    lengths_to_offsets,
    parent_indices,
    reduce_lists,
    mix64,
)
from vaultpulse.llm.boosted_trees import BoostingConfig, TreeEnsemble, fit_boosted_trees
from vaultpulse.llm.documents import filter_by_ids, sanitize_text
from vaultpulse.llm.tasks import Columns, with_text_features
from vaultpulse.llm.words import EncodedWords

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "period": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"()<>[]{}",
    "symbol": b"#$%&*+/=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
_ITEM_BITS = 40


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_statistics(
    name: str, items: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each text's fraction of duplicate items and the relative frequency of its most common item."""
    keys, counts = np.unique(
        parent_indices(lengths) << _ITEM_BITS | items.astype(np.int64),
        return_counts=True,
    )
    n_distinct = np.bincount(keys >> _ITEM_BITS, minlength=len(lengths))
    max_counts = reduce_lists(np.maximum, counts, lengths_to_offsets(n_distinct))
    return {
        f"repeated_{name}_share": _share(lengths - n_distinct, lengths),
        f"top_{name}_share": _share(max_counts, lengths),
    }


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_flat_bytes(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.diff(offsets)
    frequencies = _share(counts, sizes[:, None])
    entropy = -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(axis=1)
    class_ratios = {
        f"{name}_share": frequencies[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return {"n_bytes": sizes, "byte_entropy": entropy, **class_ratios}


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = EncodedWords.between_spaces(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    features = {
        "mean_word_length": word_lengths,
        "short_word_share": word_lengths <= 3,
        "alphabetic_word_share": pc.utf8_is_alpha(words.vocabulary),
        "upper_word_share": pc.utf8_is_upper(words.vocabulary),
        "title_word_share": pc.utf8_is_title(words.vocabulary),
    }
    previous_codes = np.roll(words.codes, 1) + 1
    previous_codes[words.offsets[:-1][words.lengths > 0]] = 0
    bigrams = previous_codes * len(words.vocabulary) + words.codes
    if len(words.vocabulary) >= 2 ** (_ITEM_BITS // 2):
        bigrams = mix64(bigrams.view(np.uint64)) >> (64 - _ITEM_BITS)
    return {
        "n_words": words.lengths,
        "longest_word": reduce_lists(
            np.maximum, word_lengths[words.codes], words.offsets
        ),
        **{
            name: _share(words.totals(np.asarray(values)), words.lengths)
            for name, values in features.items()
        },
        **_repetition_statistics("word", words.codes, words.lengths),
        **_repetition_statistics("word_pair", bigrams, words.lengths),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = EncodedWords.of_lists(pc.split_pattern(texts, "\n"))
    line_lengths = pc.binary_length(lines.vocabulary).to_numpy()
    ends_with_punct = np.any(
        [np.asarray(pc.ends_with(lines.vocabulary, punct)) for punct in '.!?"'], axis=0
    )
    features = {
        "mean_line_length": line_lengths,
        "short_line_share": line_lengths < 30,
        "ended_line_share": ends_with_punct,
    }
    return {
        "n_lines": lines.lengths,
        **{
            name: _share(lines.totals(values), lines.lengths)
            for name, values in features.items()
        },
        **_repetition_statistics("line", lines.codes, lines.lengths),
    }


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-agnostic features for each text, keyed by feature name."""
    return (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )


def statistic_names() -> list[str]:
    return list(text_statistics(pa.array([""])))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    forest: TreeEnsemble

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if the score is at least 0.5, else 0).

        Scores depend only on the text, so duplicate rows get the same score. Empty and null texts are also scored.
        """

        def predict(texts: pa.Array) -> Columns:
            return [self.forest.probabilities(_build_feature_matrix(texts))]

        scored = with_text_features(docs, sanitize_text(), "score double", predict)
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 100_000,
    config: BoostingConfig = BoostingConfig(),
) -> QualityClassifier:
    """Fit a classifier to the binary `label_col` of `labels`, using up to `max_rows` documents sampled by id hash.

    Labels other than 0 or 1 (including null) are ignored, as are those whose id is null or missing from `docs`.
    Ids are deduplicated, keeping the lowest label. If there are no valid labels, every score is 0.5.
    """
    valid_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("int").alias("label"))
    )
    sampled_labels = (
        filter_by_ids(valid_labels, docs, "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    n_features = len(statistic_names())

    def extract_features(texts: pa.Array) -> Columns:
        return [
            pa.FixedSizeListArray.from_arrays(
                _build_feature_matrix(texts).ravel(), n_features
            )
        ]

    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    featurized = with_text_features(
        examples, sanitize_text(), "statistics array<float>", extract_features
    )
    deduplicated = featurized.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    train_table = deduplicated.toArrow().sort_by("doc_id")
    feature_matrix = (
        pc.list_flatten(train_table["statistics"]).to_numpy().reshape(-1, n_features)
    )
    return QualityClassifier(
        fit_boosted_trees(feature_matrix, train_table["label"].to_numpy(), config)
    )
