"""Language identification that backs off from words to character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its longest known character n-grams. Word scores are summed per text.

Some language always ranks first, so a second check tests whether the text is in a trained language at all:
its vocabulary coverage must be a reasonable fraction of that expected from the top language's training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, log, when

from vaultpulse.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    sigmoid,
    sum_by_key,
)
from vaultpulse.llm.documents import (
    sanitize_text,
    deterministic_uniform,
    unique_column_name,
)
from vaultpulse.llm.tasks import (
    Batches,
    Columns,
    with_text_features,
    map_batches,
    text_chunks,
)
from vaultpulse.llm.words import LETTERS, EncodedWords
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.sources.storage import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Feature kinds: whole words, then n-gram lengths in backoff order.
_WORD_KIND = 0
_NGRAM_LENGTHS = (5, 4, 3, 2, 1)
FEATURE_KINDS = (_WORD_KIND, *_NGRAM_LENGTHS)
# A feature unseen in a language is treated as this many times rarer than the model's frequency cutoff.
_UNSEEN_FACTOR = 10
# Fraction of the expected coverage reached by an out-of-domain text and by a foreign-language text, respectively.
_OWN_PART, _FOREIGN_PART = 1 / 2, 1 / 20
# Prior odds that a text is in one of the trained languages.
_KNOWN_LANGUAGE_PRIOR_ODDS = 20
_SCORES_AT_ONCE = 2**21


def _hash_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of the space-padded words, and each n-gram's word index."""
    padded = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_lengths = pc.utf8_length(words).to_numpy()
    counts = np.maximum(word_lengths + 3 - length, 0) if length > 1 else word_lengths
    starts = concat_ranges(
        lengths_to_offsets(word_lengths + 1)[:-1] + (length == 1), counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + code_points[starts + offset])
    return hashes.view(np.int64), parent_indices(counts)


@dataclass(frozen=True)
class FeatureTable:
    """Sorted feature hashes with per-language gains (log frequency relative to an unseen feature)."""

    keys: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, keys: np.ndarray, word_indices: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain per word and language, ignoring features that are not in the table."""
        key_indices = find_sorted(self.keys, keys)
        is_known = key_indices < len(self.keys)
        key_indices = key_indices[is_known]
        word_indices = word_indices[is_known]
        lengths = self.offsets[key_indices + 1] - self.offsets[key_indices]
        entries = concat_ranges(self.offsets[key_indices], lengths)
        flat_indices = (
            np.repeat(word_indices, lengths) * shape[1] + self.languages[entries]
        )
        sums = np.bincount(
            flat_indices, self.gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        return (
            sums / np.maximum(np.bincount(word_indices, minlength=shape[0]), 1)[:, None]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identifier. `coverage` is each language's expected in-vocabulary rate on new text."""

    languages: list[str]
    coverage: np.ndarray
    features: dict[int, FeatureTable]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language `lang_pred` and the probabilities `score` and `learned`.

        `score` is the prediction's probability among the trained languages, and `learned` is the probability
        that the text is in any of them. Null texts and texts without letters get `und` with probabilities of 0,
        as do all texts if the model has no languages. Ties are broken by language name. Only the text is used,
        so duplicate rows get the same result.
        """
        return with_text_features(
            docs,
            sanitize_text(),
            "lang_pred string, score double, learned double",
            self._predict,
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep rows whose `score` and `learned` exceed `min_score`, or rows with a letter if the model is empty."""
        if not self.languages:
            return docs.filter(sanitize_text().rlike(r"\p{L}"))
        score_col = unique_column_name(docs, "score")
        scored = with_text_features(
            docs,
            sanitize_text(),
            f"{score_col} double",
            lambda texts: [np.minimum(*self._predict(texts)[1:])],
        )
        return scored.filter(col(score_col) > min_score).drop(score_col)

    def _totals(self, words: EncodedWords) -> np.ndarray:
        """Return one row per text: its score for each language, followed by its in-vocabulary word count."""
        vocab_size = len(words.vocabulary)
        n_languages = len(self.languages)
        scores = self.features[_WORD_KIND].mean_gains(
            words.hashes().view(np.int64),
            np.arange(vocab_size),
            (vocab_size, n_languages),
        )
        n_known = words.totals(scores.any(axis=1))
        unseen = np.arange(vocab_size)
        for length in _NGRAM_LENGTHS:
            unseen = unseen[~scores[unseen].any(axis=1)]
            ngrams = _hash_ngrams(words.vocabulary.take(unseen), length)
            scores[unseen] = self.features[length].mean_gains(
                *ngrams, (len(unseen), n_languages)
            )
        return np.column_stack([*map(words.totals, scores.T.copy()), n_known])

    def _predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        words = EncodedWords.normalized(texts, LETTERS)
        sums = sum(
            map(self._totals, words.parts(_SCORES_AT_ONCE // len(self.languages)))
        )
        totals, n_known = sums[:, :-1], sums[:, -1]
        # Words are far from independent, so scale the evidence to grow with the square root of the word count.
        damping = np.sqrt(np.maximum(words.lengths, 1))
        score = 1 / np.exp(
            (totals - totals.max(axis=1, keepdims=True)) / damping[:, None]
        ).sum(axis=1)
        best = totals.argmax(axis=1)
        has_words = words.lengths > 0
        log_odds = (
            np.log(_KNOWN_LANGUAGE_PRIOR_ODDS)
            + _coverage_log_likelihood_ratio(
                n_known, words.lengths, self.coverage[best]
            )
            / damping
        )
        known_language_prob = sigmoid(log_odds) * totals.any(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_words, best, len(self.languages))
        )
        return labels, score * has_words, known_language_prob


def _coverage_log_likelihood_ratio(
    n_known: np.ndarray, n_words: np.ndarray, coverage: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio of the in-vocabulary word count under this language versus a foreign one."""
    oov_log_ratio = np.log1p(-_OWN_PART * coverage) - np.log1p(
        -_FOREIGN_PART * coverage
    )
    return (
        n_known * np.log(_OWN_PART / _FOREIGN_PART)
        + (n_words - n_known) * oov_log_ratio
    )


def _count_features(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for texts in text_chunks(
                [batch.filter(pc.equal(batch["language"], language))]
            ):
                words = EncodedWords.normalized(texts, LETTERS)
                counts = words.counts()
                counts_by_kind = {_WORD_KIND: (words.hashes().view(np.int64), counts)}
                for length in _NGRAM_LENGTHS:
                    keys, word_indices = _hash_ngrams(words.vocabulary, length)
                    counts_by_kind[length] = sum_by_key(keys, counts[word_indices])
                for kind, (keys, totals) in counts_by_kind.items():
                    yield np.full(len(keys), language), np.full(
                        len(keys), kind
                    ), keys, totals


def _build_feature_table(entries: pa.Table) -> FeatureTable:
    entries = entries.sort_by([("key", "ascending"), ("language", "ascending")])
    keys, lengths = np.unique(entries["key"].to_numpy(), return_counts=True)
    return FeatureTable(
        keys,
        lengths_to_offsets(lengths),
        entries["language"].to_numpy(),
        entries["gain"].to_numpy(),
    )


def fit_language_identifier(
    docs: DataFrame,
    docs_per_language: int = 10_000,
    max_features: int = 200_000,
    max_entries: int = 5_000_000,
) -> LanguageIdentifier:
    """Fit a language identifier on `text` and `lang`, ignoring rows with a null `lang`.

    Languages with more than `docs_per_language` rows are downsampled to about that many by hashing the text
    and id. Features need a relative frequency of at least `1 / max_features` within their language and kind,
    so each such group has at most `max_features`. Rarer words are scored by their n-grams. All languages
    share a budget of `max_entries` (about 24 bytes each), which bounds the data collected and sent to tasks.
    """
    labelled = docs.filter(col("lang").isNotNull()).withColumn(
        "lang", col("lang").cast("string")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return LanguageIdentifier([], np.zeros(0), {})
    languages = sorted(doc_counts)
    lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_rate = get(
        lit([docs_per_language / doc_counts[language] for language in languages]),
        lang_index,
    )
    sample = labelled.filter(
        deterministic_uniform("doc_id", "text") < sample_rate
    ).select(lang_index.alias("language"), sanitize_text().alias("text"))

    partial_counts = map_batches(
        sample, "language int, kind int, key bigint, n bigint", _count_features
    )
    counts = staged(
        partial_counts.groupBy("language", "kind", "key").agg(F.sum("n").alias("n"))
    )
    totals = broadcast_if_small(
        counts.groupBy("language", "kind").agg(F.sum("n").alias("total"))
    )
    scaled_freq = (
        col("n")
        / col("total")
        * min(max_features, max_entries // (len(languages) * len(FEATURE_KINDS)))
    )
    frequent = counts.join(totals, ["language", "kind"]).filter(scaled_freq >= 1)
    gain = log(scaled_freq * _UNSEEN_FACTOR).cast("float")
    # Good-Turing estimate: exclude words seen once, which would be out of vocabulary if held out.
    covered = when(col("n") > 1, col("n") / col("total")).otherwise(0).cast("float")
    model = frequent.select(
        "kind", "key", "language", gain.alias("gain"), covered.alias("covered")
    ).toArrow()
    words = model.filter(pc.field("kind") == _WORD_KIND).sort_by("key")
    coverage = np.bincount(
        words["language"].to_numpy(), words["covered"].to_numpy(), len(languages)
    )
    features = {
        kind: _build_feature_table(model.filter(pc.field("kind") == kind))
        for kind in FEATURE_KINDS
    }
    return LanguageIdentifier(languages, coverage, features)
