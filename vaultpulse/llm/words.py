"""Dictionary encoding of the words in a text chunk, so that each distinct word is processed only once."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vaultpulse.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
)


@dataclass(frozen=True)
class Alphabet:
    """The ASCII characters allowed in words, and a regex that matches the remaining word separators."""

    ascii: str
    separators: str

    def folding(self) -> bytes:
        """Return a translation table that lowercases A-Z and maps ASCII outside the alphabet to spaces."""
        characters = (chr(code) for code in range(128))
        folded = "".join(
            char.lower() if char in self.ascii else " " for char in characters
        )
        return folded.encode() + bytes(range(128, 256))


# A combining mark is treated as part of the preceding letter.
LETTERS = Alphabet(string.ascii_letters, r"^\pM+|[^\pL\pM]\PL*")
LETTERS_AND_DIGITS = Alphabet(string.ascii_letters + string.digits, r"[^\pL\pM\pN]+")


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, where text `i` consists of `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> EncodedWords:
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.intp),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> EncodedWords:
        """Split texts into words on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        return cls.of_lists(
            pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        )

    @classmethod
    def normalized(cls, texts: pa.Array, alphabet: Alphabet) -> EncodedWords:
        """Extract lowercase words using `alphabet`. ASCII is handled bytewise, the rest once per distinct piece."""
        data, offsets = to_flat_bytes(texts)
        folded = np.frombuffer(data.tobytes().translate(alphabet.folding()), np.uint8)
        pieces = cls.between_spaces(
            to_binary_array(folded, offsets).view(pa.large_string())
        )
        lowercased = pc.utf8_lower(pieces.vocabulary)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
        space_delimited = pc.replace_substring_regex(
            lowercased.filter(has_non_alpha), alphabet.separators, " "
        )
        piece_words = cls.between_spaces(
            pc.replace_with_mask(lowercased, has_non_alpha, space_delimited)
        )
        lengths = piece_words.lengths[pieces.codes]
        codes = piece_words.codes[
            concat_ranges(piece_words.offsets[pieces.codes], lengths)
        ]
        return cls(
            piece_words.vocabulary, codes, lengths_to_offsets(lengths)[pieces.offsets]
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def parts(self, size: int) -> Iterator[EncodedWords]:
        """Split the vocabulary into slices of `size` words and yield the texts filtered to each slice."""
        if len(self.vocabulary) <= size:
            yield self
            return
        for start in range(0, len(self.vocabulary), size):
            in_slice = (self.codes >= start) & (self.codes < start + size)
            offsets = lengths_to_offsets(in_slice)[self.offsets]
            yield EncodedWords(
                self.vocabulary[start : start + size],
                self.codes[in_slice] - start,
                offsets,
            )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one value per vocabulary word, over the words of each text."""
        return reduce_lists(np.add, word_values[self.codes], self.offsets)
