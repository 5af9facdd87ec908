"""Exact search for the edges missed by pivot comparisons, without materializing document pairs.

A cell is the set of documents that share an LSH bucket with one pivot. It is open if it spans multiple components.
Members that share too few shingles with other components are pruned first, which eliminates large cells whose
documents only have boilerplate in common. The remaining members are partitioned into blocks of bounded size.
Every missing edge has an endpoint outside the cell's main component, so pairs of main-component blocks are
skipped. Each other pair of blocks is compared by matrix multiplication, keeping only edges that merge components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from vaultpulse.llm.arrays import parent_indices
from vaultpulse.llm.components import with_component
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.sources.storage import checkpointed

# Approximate number of shingles per block. Each document counts as at least _DOCUMENT_SHINGLES.
BLOCK_SHINGLES = 2**18
_DOCUMENT_SHINGLES = 2**8
_COLUMNS_PER_CHUNK = 2**12


def intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, n_left: int
) -> np.ndarray:
    """Return the intersection size of each of the first `n_left` sets with every other set."""
    order = np.argsort(elements)
    elements = elements[order]
    set_indices = parent_indices(sizes)[order]
    is_repeat = np.concatenate([[False], elements[1:] == elements[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    set_indices = set_indices[is_shared]
    overlaps = np.zeros((n_left, len(sizes)))
    for chunk in np.split(
        np.arange(len(columns)),
        np.flatnonzero(np.diff(columns // _COLUMNS_PER_CHUNK)) + 1,
    ):
        chunk_columns = columns[chunk] % _COLUMNS_PER_CHUNK
        incidence_matrix = np.zeros(
            (len(sizes), chunk_columns.max(initial=0) + 1), np.float32
        )
        incidence_matrix[set_indices[chunk], chunk_columns] = 1
        overlaps += incidence_matrix[:n_left] @ incidence_matrix.T
    return overlaps


def _spanning_edges(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one (node, root) edge per node using union-find, preserving connectivity."""
    nodes, endpoints = np.unique([first, second], return_inverse=True)
    roots = np.arange(len(nodes))
    while not np.array_equal(*(endpoint_roots := roots[endpoints])):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return nodes, nodes[roots]


def _open(members: DataFrame) -> DataFrame:
    """Return the members of open cells with their cell's `main` component, `smallest` set size and block counts."""
    weight = F.sum(greatest("n_shingles", lit(_DOCUMENT_SHINGLES))).alias("weight")
    component_stats = members.groupBy("pivot", "component").agg(
        weight, F.min("n_shingles").alias("smallest")
    )
    cell_stats = component_stats.groupBy("pivot").agg(
        max_by("component", "weight").alias("main"),
        F.min("smallest").alias("smallest"),
        ceil(F.max("weight") / BLOCK_SHINGLES).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias(
            "other_blocks"
        ),
    )
    return members.join(
        broadcast_if_small(cell_stats.filter("other_blocks > 0")), "pivot"
    )


def _prune_candidates(
    members: DataFrame, doc_shingles: DataFrame, percent: int
) -> DataFrame:
    """Keep members whose upper bound on Jaccard similarity is at least `percent`.

    The bound assumes the cell's smallest set contains every shingle the member shares with other components.
    """
    docs = doc_shingles.join(
        broadcast_if_small(members.select("doc_id", "component").distinct()), "doc_id"
    )
    occurrences = docs.select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_shingles = occurrences.join(
        broadcast_if_small(shingle_flags.filter("is_shared").select("shingle")),
        "shingle",
    )
    candidates = members.join(
        broadcast_if_small(
            shared_shingles.groupBy("doc_id").agg(count("*").alias("shared"))
        ),
        "doc_id",
    )
    min_union_size = col("n_shingles") + greatest(
        col("smallest") - col("shared"), lit(0)
    )
    return candidates.filter(100 * col("shared") >= percent * min_union_size)


def _tiles(members: DataFrame) -> DataFrame:
    """Assign members to blocks and replicate each for every block pair (`left`, `right`) that includes its block."""
    is_main = col("component") == col("main")
    n_other_blocks = col("other_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(is_main, n_other_blocks + pmod(doc_hash, "main_blocks")).otherwise(
        pmod(doc_hash, n_other_blocks)
    )
    partner_blocks = sequence(
        lit(0), n_other_blocks + when(is_main, 0).otherwise(col("main_blocks")) - 1
    )
    replicated = members.select(
        "pivot",
        "doc_id",
        "component",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    return replicated.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )


def find_remaining_edges(
    cells: DataFrame, doc_shingles: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Return edges connecting all `components` that have similar members in the same cell.

    `cells` has columns `pivot` and `doc_id`; `doc_shingles` has `doc_id`, `n_shingles` and `shingles`.
    """

    def compare_blocks(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        sizes, component_ids, blocks = (
            tile[name].to_numpy() for name in ("n_shingles", "component", "block")
        )
        n_left = np.count_nonzero(blocks == blocks[0])
        overlaps = intersection_sizes(
            pc.list_flatten(tile["shingles"]).to_numpy(), sizes, n_left
        )
        left_indices, right_indices = np.nonzero(
            100 * overlaps >= percent * (sizes[:n_left, None] + sizes - overlaps)
        )
        return pa.table(
            list(
                _spanning_edges(
                    component_ids[left_indices], component_ids[right_indices]
                )
            ),
            ["a", "b"],
        )

    members = checkpointed(
        with_component(cells, components).join(
            doc_shingles.select("doc_id", "n_shingles"), "doc_id"
        )
    )
    members = _prune_candidates(_open(members), doc_shingles, percent).select(
        *members.columns
    )
    tiles = _tiles(_open(members)).join(doc_shingles, "doc_id")
    return tiles.groupBy("pivot", "left", "right").applyInArrow(
        compare_blocks, "a bigint, b bigint"
    )
