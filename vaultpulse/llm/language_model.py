"""Text scoring with a neural language model trained on the corpus itself.

Tokens are whitespace-separated, ASCII-lowercased words plus an end-of-text token. The network predicts a
token's class from the preceding classes. Each of the most frequent words has its own class; all others are
bucketed by suffix and split their class's probability by add-one smoothed corpus counts, with one extra count
reserved for unseen words. Probabilities therefore sum to one for any vocabulary size.

Word counts stay in a DataFrame. Common-word counts are broadcast with the network; rare-word counts are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from vaultpulse.llm.arrays import (
    find_sorted,
    to_flat_bytes,
    lengths_to_offsets,
    reduce_lists,
    mix64,
    sum_by_key,
)
from vaultpulse.llm.documents import sanitize_text
from vaultpulse.llm.log_bilinear import BOUNDARY, LogBilinear, build_examples
from vaultpulse.llm.tasks import (
    Batches,
    Columns,
    with_text_features,
    map_batches,
    sum_over_tasks,
    text_chunks,
)
from vaultpulse.llm.words import EncodedWords
from vaultpulse.sources.storage import staged

# A word's hash key modulo this value is its suffix bucket.
SUFFIX_BUCKETS = 256
# A task flushes its partial counts once it has buffered this many entries.
_COUNTS_PER_TASK = 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. `rounds` is the number of times per-task models are averaged during the single epoch."""

    word_classes: int = 255
    context: int = 4
    width: int = 16
    rounds: int = 3
    learning_rate: float = 0.02
    broadcast_words: int = 2**20
    seed: int = 0


def tokenize_with_keys(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Return the tokenized texts and a hash key for each vocabulary entry."""
    words = EncodedWords.between_spaces(pc.ascii_lower(texts))
    data, offsets = to_flat_bytes(words.vocabulary)
    suffixes = data[offsets[1:] - 1] + 256 * data[
        np.maximum(offsets[1:] - 2, offsets[:-1])
    ].astype(np.uint64)
    return words, (
        words.hashes() // SUFFIX_BUCKETS * SUFFIX_BUCKETS
        + mix64(suffixes) % SUFFIX_BUCKETS
    ).view(np.int64)


def _count_words(batches: Batches) -> Iterator[Columns]:
    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for texts in text_chunks(batches):
        words, keys = tokenize_with_keys(texts)
        buffer.append((keys, words.counts()))
        if sum(len(keys) for keys, _ in buffer) >= _COUNTS_PER_TASK:
            yield sum_by_key(*map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield sum_by_key(*map(np.concatenate, zip(*buffer)))


@dataclass(frozen=True)
class Predictor:
    """Model state sent to tasks: the sorted keys of common words, their counts and classes, and the network."""

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_sizes: np.ndarray
    network: LogBilinear

    def _read(
        self, texts: pa.Array
    ) -> tuple[EncodedWords, np.ndarray, np.ndarray, np.ndarray]:
        """Return the encoded words, vocabulary keys and counts (0 unless common), and the network's examples."""
        words, keys = tokenize_with_keys(texts)
        indices = find_sorted(self.keys, keys)
        is_common = indices < len(self.keys)
        counts = np.zeros(len(keys), np.int64)
        classes = 1 + keys % SUFFIX_BUCKETS
        counts[is_common], classes[is_common] = (
            self.counts[indices[is_common]],
            self.classes[indices[is_common]],
        )
        return (
            words,
            keys,
            counts,
            build_examples(classes[words.codes], words.offsets, self.network.context),
        )

    def trained_on(self, docs: DataFrame, learning_rate: float) -> Predictor:
        """Train a copy of the network in each task and average the copies, weighted by token count."""

        def train(chunks: Iterator[pa.Array]) -> np.ndarray:
            network, n_tokens = self.network.trained(
                (self._read(texts)[-1] for texts in chunks), learning_rate
            )
            return np.append(network.parameters, 1.0) * n_tokens

        sums = sum_over_tasks(docs, [len(self.network.parameters) + 1], train)
        if not sums[-1]:
            return self
        return replace(
            self,
            network=replace(
                self.network, parameters=(sums[:-1] / sums[-1]).astype(np.float32)
            ),
        )

    def partial_scores(self, texts: pa.Array) -> Columns:
        """Return each text's token count, common-token count and log-count sum, class score, and rare-word keys."""
        words, keys, counts, examples = self._read(texts)
        class_scores = (
            self.network.log_probabilities(examples)
            - np.log(self.class_sizes)[examples[:, -1]]
        ) / np.log(10)
        is_rare = (counts == 0)[words.codes]
        n_end_tokens = self.class_sizes[BOUNDARY] - 1
        return (
            words.lengths + 1,
            words.totals(counts > 0).astype(np.int64) + (n_end_tokens > 0),
            words.totals(np.log10(counts + 1)) + np.log10(n_end_tokens + 1),
            reduce_lists(np.add, class_scores, lengths_to_offsets(words.lengths + 1)),
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(is_rare)[words.offsets], keys[words.codes[is_rare]]
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    predictor: Predictor
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row.

        `score` is the text's log10 probability under the model, and `base_score` is the same under an add-one
        smoothed unigram baseline. An empty or null text has only the end-of-text token. Ids are passed
        through, so they may be null or duplicated.
        """
        ddl = "n_tokens bigint, n_common bigint, log_counts double, of_classes double, rare array<bigint>"
        partial = with_text_features(
            docs.select("doc_id", "text"),
            sanitize_text(),
            ddl,
            self.predictor.partial_scores,
        )
        partial = staged(
            partial.drop("text").withColumn("row", monotonically_increasing_id())
        )
        rare_tokens = partial.select("row", explode("rare").alias("key")).join(
            self.rare_counts, "key"
        )
        log_rare = F.sum(log10(col("n") + 1))
        rare_stats = rare_tokens.groupBy("row").agg(
            count("*").alias("n_rare"), log_rare.alias("log_rare")
        )
        joined = partial.join(rare_stats, "row", "left").fillna(
            0, ["n_rare", "log_rare"]
        )
        log_counts = col("log_counts") + col("log_rare")
        log_total = log10(lit(self.train_tokens + self.distinct_tokens + 1))
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_common") + col("n_rare")).alias("n_known"),
            lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("of_classes")).alias("score"),
        )


def _init_predictor(
    common_counts: pa.Table,
    suffix_sizes: np.ndarray,
    n_docs: int,
    config: TrainingConfig,
) -> Predictor:
    """Build an untrained predictor. Class ids are ordered: end of text, suffix buckets, most frequent words."""
    keys, counts = (
        column.to_numpy() for column in common_counts.sort_by("key").columns
    )
    classes = (1 + keys % SUFFIX_BUCKETS).astype(np.int32)
    frequent = np.argsort(-counts, kind="stable")[: config.word_classes]
    sizes = np.concatenate([[n_docs], suffix_sizes, counts[frequent]]) + 1.0
    np.subtract.at(sizes, classes[frequent], counts[frequent] + 1)
    classes[frequent] = 1 + SUFFIX_BUCKETS + np.arange(len(frequent))
    network = LogBilinear.untrained(
        sizes / sizes.sum(), config.context, config.width, config.seed
    )
    return Predictor(keys, counts, classes, sizes, network)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the tokens in all rows, including duplicates, then train for one epoch.

    The counts are exact. The trained network depends slightly on how the rows are partitioned.
    """
    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")), "key bigint, n bigint", _count_words
    )
    counts = staged(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))
    # Choose the common-word cutoff from a log-scale histogram: four bins per doubling, a few hundred at most.
    count_bin = floor(4 * log2("n"))
    histogram = (
        counts.groupBy(count_bin, pmod("key", lit(SUFFIX_BUCKETS)))
        .agg(count("*"), F.sum("n"))
        .toArrow()
    )
    bins, suffixes, n_words, n_tokens = (
        column.to_numpy() for column in histogram.columns
    )
    cumulative_words = np.bincount(bins, n_words)[::-1].cumsum()
    is_common = count_bin >= int((cumulative_words > config.broadcast_words).sum())

    n_docs = docs.count()
    suffix_sizes = np.bincount(suffixes, n_words + n_tokens, SUFFIX_BUCKETS)
    predictor = _init_predictor(
        counts.filter(is_common).toArrow(), suffix_sizes, n_docs, config
    )
    for round_index in range(config.rounds):
        shard = docs.filter(pmod(xxhash64("doc_id"), lit(config.rounds)) == round_index)
        predictor = predictor.trained_on(
            shard, config.learning_rate / (1 + round_index)
        )
    totals = int(n_tokens.sum()) + n_docs, int(n_words.sum()) + (n_docs > 0)
    return LanguageModel(predictor, counts.filter(~is_common), *totals)
