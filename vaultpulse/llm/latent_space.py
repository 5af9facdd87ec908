"""TF-IDF passage vectors and their projection onto the leading singular vectors of a corpus.

A passage is two adjacent 16-word halves, so passages overlap and any span of up to 17 words is fully contained
in one. Terms are hashed words, weighted by inverse document frequency (IDF) over the corpus passages. A term
counts once per half in which it occurs, so a repeated word cannot dominate the vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from vaultpulse.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from vaultpulse.llm.tasks import sum_over_tasks
from vaultpulse.llm.words import LETTERS_AND_DIGITS, EncodedWords

HALF_PASSAGE_WORDS = 16
PASSAGE_WORDS = 2 * HALF_PASSAGE_WORDS
# Term 0 pads a text's last half-passage and has zero weight.
TERM_BUCKETS = 2**17
_OVERSAMPLING = 16
_ROWS_PER_CHUNK = 32


def _pad_rows(
    values: np.ndarray, lengths: np.ndarray, n_rows: np.ndarray
) -> np.ndarray:
    """Reshape each list into its `n_rows` zero-padded rows of width `HALF_PASSAGE_WORDS`."""
    rows = np.zeros((n_rows.sum(), HALF_PASSAGE_WORDS), np.int32)
    rows.reshape(-1)[
        concat_ranges(HALF_PASSAGE_WORDS * lengths_to_offsets(n_rows)[:-1], lengths)
    ] = values
    return rows


def _zero_duplicates(rows: np.ndarray) -> np.ndarray:
    """Sort each row in place and replace its duplicates with zeros."""
    rows.sort(axis=1)
    rows[:, 1:] *= rows[:, 1:] != rows[:, :-1]
    return rows


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of `table` selected by each row of `indices` (a sparse-dense matrix product)."""
    sums = np.empty((len(indices), table.shape[1]), np.float32)
    for start in range(0, len(indices), _ROWS_PER_CHUNK):
        block = slice(start, start + _ROWS_PER_CHUNK)
        table.take(indices[block].T, axis=0).sum(axis=0, out=sums[block])
    return sums


@dataclass(frozen=True)
class Passages:
    """Overlapping passages from a batch of texts.

    Passage `i` spans rows `first_half[i]` and `first_half[i] + 1` of `halves`, and starts at word `start[i]`
    of text `text[i]`.
    """

    words: EncodedWords
    hashes: np.ndarray
    halves: np.ndarray
    first_half: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        words = EncodedWords.normalized(texts, LETTERS_AND_DIGITS)
        hashes = words.hashes()
        counts = np.maximum(-(-words.lengths // HALF_PASSAGE_WORDS) - 1, 1)
        halves = _zero_duplicates(
            _pad_rows(hashes_to_terms(hashes)[words.codes], words.lengths, counts + 1)
        )
        text_indices = parent_indices(counts)
        return cls(
            words,
            hashes,
            halves,
            np.arange(len(text_indices)) + text_indices,
            text_indices,
            HALF_PASSAGE_WORDS * concat_ranges(0 * counts, counts),
        )

    def words_of(
        self, text_index: int, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the word hashes for a span of the given text."""
        codes = self.words.codes[
            self.words.offsets[text_index] : self.words.offsets[text_index + 1]
        ]
        return self.hashes[codes[max(start, 0) : end]]

    def both_halves(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        return sliding_window_view(self.halves.ravel(), PASSAGE_WORDS)[
            HALF_PASSAGE_WORDS * self.first_half[selection]
        ]

    def terms(self) -> np.ndarray:
        """Return each passage's distinct terms, with zeros for duplicates and padding."""
        return _zero_duplicates(self.both_halves())

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return each vector's L2 norm, or 1 for an empty passage. Uses `n**2 == 3n - 2` for counts of 1 or 2."""
        half_sums, distinct_sums = (
            np.einsum("ij->i", (idf**2).take(rows))
            for rows in (self.halves, self.terms())
        )
        squared_norms = (
            3 * (half_sums[self.first_half] + half_sums[self.first_half + 1])
            - 2 * distinct_sums
        )
        return np.sqrt(np.where(squared_norms > 0, squared_norms, 1))


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (1 + hashes % (TERM_BUCKETS - 1)).astype(np.int32)


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over all passages in `docs`, and the passage count."""

    def count_terms(chunks: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(TERM_BUCKETS + 1)
        for texts in chunks:
            terms = Passages.of(texts).terms()
            counts += np.append(
                np.bincount(terms.ravel(), minlength=TERM_BUCKETS), len(terms)
            )
        return counts

    counts = sum_over_tasks(docs, [TERM_BUCKETS + 1], count_terms)
    idf = np.log1p((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[-1])


@dataclass(frozen=True)
class LatentSpace:
    """A projection with one `basis` row per entry of the sorted `terms`. The first, 0, represents unlisted terms."""

    rarity: np.ndarray
    terms: np.ndarray
    basis: np.ndarray

    def _rows(self, passages: Passages) -> np.ndarray:
        term_to_row = np.zeros(TERM_BUCKETS, np.int32)
        term_to_row[self.terms] = np.arange(len(self.terms))
        return term_to_row.take(passages.halves)

    def _weights(self) -> np.ndarray:
        return self.rarity[self.terms, None]

    def project(self, passages: Passages, power: int = 1) -> np.ndarray:
        """Project the passage vectors onto the basis, dividing each by its L2 norm raised to `power`."""
        halves = _sum_rows(self.basis * self._weights(), self._rows(passages))
        projected = halves[passages.first_half]
        projected += halves[passages.first_half + 1]
        projected /= passages.norms(self.rarity)[:, None] ** power
        return projected

    def gram_product(self, chunks: Iterable[pa.Array]) -> np.ndarray:
        """Compute `A.T @ A @ basis`, where the rows of `A` are the unit vectors of all passages."""
        total = np.zeros_like(self.basis)
        for passages in map(Passages.of, chunks):
            scaled = self.project(passages, power=2)
            # Halves are 1-indexed here, which reserves row 0 for zero padding.
            half_sums = np.zeros(
                (len(passages.halves) + 1, scaled.shape[1]), np.float32
            )
            half_sums[passages.first_half + 1] = scaled
            half_sums[passages.first_half + 2] += scaled
            rows = self._rows(passages).ravel()
            nonzero = np.flatnonzero(rows)
            postings = np.sort(
                rows[nonzero].astype(np.int64) << 32 | nonzero // HALF_PASSAGE_WORDS + 1
            )
            term_counts = np.bincount(rows, minlength=len(self.terms))[1:]
            n_rows = np.maximum(-(-term_counts // HALF_PASSAGE_WORDS), 1)
            sums = _sum_rows(
                half_sums, _pad_rows(postings & 0xFFFFFFFF, term_counts, n_rows)
            )
            total[1:] += np.add.reduceat(sums, lengths_to_offsets(n_rows)[:-1])
        return total * self._weights()


def fit_latent_space(
    docs: DataFrame,
    queries: pa.Array,
    idf: np.ndarray,
    n_passages: int,
    rank: int,
    seed: int,
) -> LatentSpace:
    """Fit a single-pass randomised SVD on the passages of `docs` and `queries`, weighting both sets equally.

    Only query terms are kept, since no other term contributes to a dot product with a query. Each task
    multiplies its partial Gram matrix by a random matrix, and the Nystrom method (Tropp et al., 2017) recovers
    the singular vectors from the sum.
    """
    query_passages = Passages.of(queries)
    terms = np.union1d([0], query_passages.halves)
    sketch_size = min(rank + _OVERSAMPLING, len(terms))
    probes = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(terms), sketch_size), np.float32
        )
    ).Q
    random_space = LatentSpace(idf, terms, probes)
    sketch = sum_over_tasks(docs, probes.shape, random_space.gram_product) / max(
        n_passages, 1
    )
    sketch += random_space.gram_product([queries]) / len(query_passages.text)

    eigvals, eigvecs = np.linalg.eigh(probes.T @ sketch)
    significant = eigvals > 1e-5 * eigvals[-1]
    basis = np.linalg.svd(
        sketch @ (eigvecs[:, significant] / np.sqrt(eigvals[significant])),
        full_matrices=False,
    ).U
    return LatentSpace(idf, terms, np.ascontiguousarray(basis[:, :rank], np.float32))
