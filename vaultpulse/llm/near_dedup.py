"""Near-duplicate detection using SetSketch LSH, a joint likelihood filter and exact Jaccard verification.

Documents with identical shingle sets are collapsed to one representative. Documents that match on a band of
registers share an LSH bucket. Buckets are never expanded into all pairs: each member is compared with one pivot,
so a million duplicates cost about a million comparisons. If members end up in different connected components,
`open_cells` finds any remaining edges between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    sequence,
    substring,
    xxhash64,
)

from vaultpulse.llm.arrays import to_binary_array, to_flat_bytes
from vaultpulse.llm.components import connected_components, with_component
from vaultpulse.llm.documents import filter_by_ids, sanitize_text
from vaultpulse.llm.open_cells import find_remaining_edges
from vaultpulse.llm.set_sketch import (
    REGISTER_DTYPE,
    joint_estimate,
    shingle_sets,
    sketch,
)
from vaultpulse.llm.tasks import Batches, Columns, with_text_features, map_batches
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.sources.storage import staged

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, registers binary"
_SHINGLE_SET_SCHEMA = "n_shingles bigint, shingles array<bigint>"
_EDGE_SCHEMA = "a bigint, b bigint"
_PAIRS_PER_ESTIMATE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Documents match if the Jaccard similarity of their shingle sets is at least `percent`.

    With the default bands, the LSH false negative rate is one in a million at exactly 75 percent similarity
    and one in a billion at 80 percent. The `max_evidence` filter adds at most one in ten million.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 52
    band_registers: int = 5
    max_evidence: float = 16.0

    def sketches(self, texts: pa.Array) -> Columns:
        """Return the size, 128-bit digest and sketch registers of each text's shingle set."""
        elements, offsets = shingle_sets(texts, self.shingle_words)
        registers = sketch(elements, offsets, self.bands * self.band_registers)
        digests = [
            xxhash.xxh3_128_digest(elements[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return (
            np.diff(offsets),
            digests,
            to_binary_array(
                registers.ravel(), np.arange(len(offsets)) * registers.shape[1]
            ),
        )

    def plausible(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_ESTIMATE):
                pairs = batch.slice(start, _PAIRS_PER_ESTIMATE)
                registers = (
                    to_flat_bytes(pairs[f"registers_{side}"])[0].view(REGISTER_DTYPE)
                    for side in "ab"
                )
                sizes = (pairs[f"n_shingles_{side}"].to_numpy() for side in "ab")
                register_matrices = (
                    values.reshape(len(pairs), -1) for values in registers
                )
                _, log_likelihood_ratio = joint_estimate(
                    *register_matrices, *sizes, self.percent / 100
                )
                yield pairs.select(["a", "b"]).filter(
                    log_likelihood_ratio <= self.max_evidence
                ).columns

    def verified(self, batches: Batches) -> Iterator[Columns]:
        for pairs in batches:
            set_pairs = zip(pairs["shingles_a"], pairs["shingles_b"])
            is_match = [
                self._links(left.values.to_numpy(), right.values.to_numpy())
                for left, right in set_pairs
            ]
            yield pairs.select(["a", "b"]).filter(is_match).columns

    def _links(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def sets(self, texts: pa.Array) -> Columns:
        elements, offsets = shingle_sets(texts, self.shingle_words)
        return np.diff(offsets), pa.LargeListArray.from_arrays(
            offsets, elements.view(np.int64)
        )


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return documents whose shingle set duplicates that of a smaller id, with the smallest such id as `first`."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    members = sketches.join(
        broadcast_if_small(digest_groups.filter("first < last").drop("last")), "digest"
    )
    return members.filter("doc_id > first").select("doc_id", "digest", "first")


def _assign_lsh_buckets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each `doc_id` with the `pivot` (smallest id) of each of its LSH buckets, excluding self-pairs."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    band_indices = sequence(lit(0), lit(similarity.bands - 1))
    bands = sketches.select("doc_id", "registers", explode(band_indices).alias("band"))
    bucket_key = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket_key.alias("bucket"), "doc_id")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    pivots = broadcast_if_small(buckets.filter("size > 1").drop("size"))
    return (
        members.join(pivots, "bucket")
        .filter("doc_id != pivot")
        .select("pivot", "doc_id")
        .distinct()
    )


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join `details` to both sides. Pivot `a` may be skewed, so join it last, when partitions are big enough to split."""
    for side in "ba":
        column_names = (
            side if name == "doc_id" else f"{name}_{side}" for name in details.columns
        )
        pairs = pairs.join(details.toDF(*column_names), side)
    return pairs


def _links(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect all similar documents in `sketches`."""
    cells = staged(_assign_lsh_buckets(sketches, similarity))
    candidate_ids = broadcast_if_small(
        cells.select(explode(array("pivot", "doc_id")).alias("doc_id")).distinct()
    )
    doc_shingles = with_text_features(
        filter_by_ids(texts, candidate_ids, "semi").distinct(),
        col("text"),
        _SHINGLE_SET_SCHEMA,
        similarity.sets,
    )
    doc_shingles = staged(doc_shingles.filter("n_shingles > 0").drop("text"))

    registers = (
        filter_by_ids(sketches, candidate_ids, "semi")
        .select("doc_id", "n_shingles", "registers")
        .distinct()
    )
    candidate_pairs = map_batches(
        _join_pair_details(cells.toDF("a", "b"), registers),
        _EDGE_SCHEMA,
        similarity.plausible,
    )
    verified_edges = map_batches(
        _join_pair_details(candidate_pairs, doc_shingles.drop("n_shingles")),
        _EDGE_SCHEMA,
        similarity.verified,
    )
    components = connected_components(staged(verified_edges))
    return components.union(
        find_remaining_edges(cells, doc_shingles, components, similarity.percent)
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest id in the connected component) and `kept` per row.

    Texts without words never match. Rows with a null id never match and are always kept. Rows with the same
    id, such as duplicates, form one node: they share the edges of all their texts and the same `kept` value.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sketches = staged(
        with_text_features(
            texts, col("text"), _SKETCH_SCHEMA, similarity.sketches
        ).drop("text")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = broadcast_if_small(_find_identical_sets(valid_sketches))
    edges = _links(
        texts, valid_sketches.join(duplicates, ["doc_id", "digest"], "anti"), similarity
    )

    components = connected_components(staged(edges.union(duplicates.drop("digest"))))
    doc_components = with_component(sketches.select("doc_id", "n_shingles"), components)
    is_representative = col("doc_id").eqNullSafe(col("component"))
    return doc_components.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by `near_duplicate_groups`, with one arbitrary row per id and text."""
    id_counts = (
        near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = broadcast_if_small(id_counts.filter("NOT kept OR count > 1"))
    deduplicated = filter_by_ids(
        docs, duplicate_ids.filter("kept"), "semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_ids(docs, duplicate_ids, "anti").union(deduplicated)
