"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in a randomised SVD space.
The text around each candidate is then verified against the item. It must contain either a long common
subsequence of words or the item's answer, and in both cases enough of the item's words by IDF weight.
"""

from __future__ import annotations

import functools
import math
import statistics
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from vaultpulse.llm.documents import sanitize_text, unique_column_name
from vaultpulse.llm.latent_space import (
    HALF_PASSAGE_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    hashes_to_terms,
)
from vaultpulse.llm.tasks import Columns, with_text_features
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.sources.storage import staged

_LEAKS_TYPE = "array<struct<overlap: double, item_id: bigint, by_answer: boolean>>"
# Longer items are checked one section at a time, so that partial leaks are detected.
_SECTION_WORDS = 2 * PASSAGE_WORDS
# Shorter matches count only if they are contiguous and cover a whole item.
_MIN_COMMON_WORDS = 10
_SUFFIX_WORDS = 4
_PASSAGES_PER_AXIS = 3
_COSINES_AT_ONCE, _PAIRS_AT_ONCE = 2**18, 2**12


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for candidate retrieval and verification.

    `min_cosine` is relative to the similarity of a verbatim copy. `min_overlap` is the fraction of an item's
    words that must match in order, and `min_coverage` the fraction of their IDF weight that must match in any
    order. Items shorter than `min_words` match by chance and are ignored. Tasks receive about `block_bytes` of
    the benchmark at a time; each additional block costs another SVD and search.
    """

    rank: int = 128
    min_cosine: float = 0.5
    min_overlap: float = 0.6
    min_coverage: float = 0.5
    min_words: int = 5
    block_bytes: int = 4 * 2**20
    seed: int = 0


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm with one integer per DP row."""
    position_masks: dict[object, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(first) - unmatched.bit_count()


def _contains_sequence(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[start : start + len(phrase)] == phrase
        for start, word in enumerate(words)
        if word == phrase[0]
    )


def _find_best_window(
    words: list[int], weights: dict[int, float], window_size: int
) -> tuple[float, list[int]]:
    """Return the highest total weight of distinct words in a sliding window, and that window (the middle on ties)."""
    window_counts: Counter[int] = Counter()
    totals = [0.0]
    for word, evicted in zip(words, [None] * window_size + words):
        window_counts[evicted] -= 1
        evicted_weight = 0 if window_counts[evicted] else weights.get(evicted, 0)
        totals.append(
            totals[-1]
            - evicted_weight
            + (0 if window_counts[word] else weights.get(word, 0))
        )
        window_counts[word] += 1
    max_weight = max(totals)
    end = statistics.median_low(
        end for end, total in enumerate(totals) if total == max_weight
    )
    return max_weight, words[max(end - window_size, 0) : end]


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items, with passage vectors scaled so that a verbatim copy has a dot product of 1."""

    item_ids: list[int | None]
    items: Passages
    answers: Passages
    space: LatentSpace
    vectors: np.ndarray
    search: LeakSearchConfig

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, space: LatentSpace, search: LeakSearchConfig
    ) -> _BenchmarkBlock:
        items = Passages.of(batch["text"])
        vectors = space.project(items)
        n_words = items.words.lengths[items.text]
        # A passage containing a copy also has unrelated words, because the item is shorter or the two are misaligned.
        n_unrelated = PASSAGE_WORDS - np.minimum(
            n_words - items.start, PASSAGE_WORDS - HALF_PASSAGE_WORDS // 2
        )
        mean_squared_idf = np.average(
            space.rarity[1:] ** 2, weights=1 / np.expm1(space.rarity[1:])
        )
        verbatim_cosine = 1 / np.sqrt(
            1 + n_unrelated * mean_squared_idf / items.norms(space.rarity) ** 2
        )
        # Downweight dimensions shared by many items: they represent common words and do not identify any one item.
        damped = vectors / np.maximum((vectors**2).sum(axis=0), _PASSAGES_PER_AXIS)
        scale = (n_words >= search.min_words) / np.maximum(
            (damped * vectors).sum(axis=1) * verbatim_cosine, 1e-12
        )
        scaled = np.ascontiguousarray(damped.T * scale, np.float32)
        return cls(
            batch["item_id"].to_pylist(),
            items,
            Passages.of(batch["answer"]),
            space,
            scaled,
            search,
        )

    def leaks(self, texts: pa.Array) -> Columns:
        passages = Passages.of(texts)
        leaks_by_doc: list[dict] = [{} for _ in range(len(texts))]
        for passage, query in self._candidates(passages):
            doc_leaks, item_id = (
                leaks_by_doc[passages.text[passage]],
                self.item_ids[self.items.text[query]],
            )
            best_overlap = doc_leaks.get(item_id, [0])[0]
            if (
                best_overlap < 1
                and (leak := self._check(passages, passage, query))
                and leak[0] > best_overlap
            ):
                doc_leaks[item_id] = leak
        return [[list(doc_leaks.values()) for doc_leaks in leaks_by_doc]]

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        projected = self.space.project(passages)
        batch_size = max(_COSINES_AT_ONCE // self.vectors.shape[1], 64)
        for start in range(0, len(projected), batch_size):
            cosines = projected[start : start + batch_size] @ self.vectors
            rows, queries = np.divmod(
                np.flatnonzero(cosines >= self.search.min_cosine), cosines.shape[1]
            )
            for i in range(0, len(rows), _PAIRS_AT_ONCE):
                pairs = np.stack(
                    [
                        rows[i : i + _PAIRS_AT_ONCE] + start,
                        queries[i : i + _PAIRS_AT_ONCE],
                    ]
                )
                yield from pairs[:, self._share_terms(passages, *pairs)].T.tolist()

    def _share_terms(
        self, passages: Passages, rows: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return a mask that excludes pairs that are close in the latent space but have few terms in common."""
        query_terms = self.items.both_halves(queries)
        is_present = (
            passages.both_halves(rows)[:, :, None] == query_terms[:, None, :]
        ).any(axis=1)
        weights = self.space.rarity[query_terms]
        return (weights * is_present).sum(
            axis=1
        ) >= self.search.min_coverage / 2 * weights.sum(axis=1)

    def _check(
        self, passages: Passages, passage: int, query: int
    ) -> tuple[float, int | None, bool] | None:
        item = self.items.text[query]
        query_start = self.items.start[query]
        item_words = self.items.words_of(item)
        start = max(
            min(query_start - HALF_PASSAGE_WORDS, len(item_words) - _SECTION_WORDS), 0
        )
        section = item_words[start : start + _SECTION_WORDS]
        doc_offset = passages.start[passage] - query_start + start
        bounds = doc_offset - PASSAGE_WORDS, doc_offset + len(section) + PASSAGE_WORDS
        context = passages.words_of(passages.text[passage], *bounds).tolist()

        idf_by_word = dict(
            zip(section.tolist(), self.space.rarity[hashes_to_terms(section)].tolist())
        )
        min_weight = self.search.min_coverage * sum(idf_by_word.values())
        if sum(idf_by_word[word] for word in idf_by_word.keys() & context) < min_weight:
            return None
        if _contains_sequence(context, section.tolist()):
            return 1.0, self.item_ids[item], False
        window_weight, window = _find_best_window(
            context, idf_by_word, len(section) * 3 // 2
        )
        if window_weight < min_weight:
            return None
        overlap = lcs_length(section.tolist(), window) / len(section)
        is_lcs_match = overlap >= max(
            self.search.min_overlap, _MIN_COMMON_WORDS / len(section)
        )
        answer = self.answers.words_of(item).tolist()
        if not answer and len(item_words) >= _MIN_COMMON_WORDS + _SUFFIX_WORDS:
            answer = item_words[-_SUFFIX_WORDS:].tolist()
        if is_lcs_match or (answer and _contains_sequence(context, answer)):
            return overlap, self.item_ids[item], not is_lcs_match
        return None


def _iter_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> Iterator[_BenchmarkBlock]:
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    items = items.filter(col("text").rlike(r"[\p{L}\p{N}]")).distinct()
    total_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("answer"))
    ).first()[0]
    if not total_bytes:
        return
    idf, n_passages = compute_idf(docs)
    n_blocks = math.ceil(total_bytes / search.block_bytes)
    for block_id in range(n_blocks):
        table = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        for batch in table.sort_by("item_id").combine_chunks().to_batches():
            if len(batch):
                space = fit_latent_space(
                    docs, batch["text"], idf, n_passages, search.rank, search.seed
                )
                yield _BenchmarkBlock.of(batch, space, search)


def _text_key() -> Column:
    return unhex(sha2(sanitize_text(), 256))


def _materialize_leaks(docs: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    """Materialise the join `key` and `leaks` of each text that contains items from this block."""
    annotated = with_text_features(
        docs.select("text"), sanitize_text(), f"leaks {_LEAKS_TYPE}", block.leaks
    )
    return staged(
        annotated.filter(size("leaks") > 0).select(_text_key().alias("key"), "leaks")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig, output_col: str
) -> DataFrame:
    """Add leaks, searching the last block lazily and staging earlier results so that no task holds two blocks."""
    staged_leaks, last_block = [], None
    for block in _iter_benchmark_blocks(docs, benchmark, search):
        if last_block is not None:
            staged_leaks.append(_materialize_leaks(docs, last_block))
        last_block = block
    if last_block is None:
        return docs.withColumn(output_col, array().cast(_LEAKS_TYPE))
    df = with_text_features(
        docs, sanitize_text(), f"{output_col} {_LEAKS_TYPE}", last_block.leaks
    )
    if not staged_leaks:
        return df
    key_col = unique_column_name(df, "key")
    staged_col = unique_column_name(df, "more_leaks")
    leaks_by_key = (
        functools.reduce(DataFrame.union, staged_leaks)
        .groupBy("key")
        .agg(flatten(collect_set("leaks")))
    )
    df = df.join(
        broadcast_if_small(leaks_by_key.toDF(key_col, staged_col)),
        _text_key() == col(key_col),
        "left",
    )
    return df.withColumn(
        output_col, coalesce(concat(output_col, staged_col), output_col)
    ).drop(key_col, staged_col)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a `leaks` array of matched items (`overlap`, `item_id`, `by_answer`), sorted by descending overlap.

    `benchmark` needs `item_id` and `text` columns. An item's answer comes from the optional `answer` column and
    defaults to its final words. Case and punctuation are ignored. Null and empty texts on either side never
    match. Results depend only on a row's text, so duplicate rows agree; duplicate items are listed once per id.
    """
    return _with_leaks(docs, benchmark, search, "leaks").withColumn(
        "leaks", sort_array("leaks", asc=False)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, and return the rest unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, benchmark, search, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )
