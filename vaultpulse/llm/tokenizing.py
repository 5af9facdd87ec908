"""Encode text as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vaultpulse.llm.arrays import to_binary_array, to_flat_bytes, lengths_to_offsets

_PIECES_PER_CALL = 64
# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_PREFIX_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer preserves the input bytes and starts a new token at every whitespace run."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _whitespace_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces and line feeds that definitely start a whitespace run, with an extra entry for the end offset."""
    mask = np.append((data == 0x20) | (data == 0x0A), False)
    mask[:2] = False
    indices = np.flatnonzero(mask)
    prev_bytes = data[indices - 1]
    mask[
        indices[
            (prev_bytes <= 0x20)
            | (
                (prev_bytes >= 0x80)
                & np.isin(data[indices - 2], _UNICODE_SPACE_PREFIX_BYTES)
            )
        ]
    ] = False
    return mask


class TextEncoder:
    """Encodes whole texts, without adding special tokens.

    With a plain byte-level tokenizer, texts are split before whitespace and each distinct piece is encoded
    once per chunk. This produces the same token ids at a fraction of the cost.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._token_bytes = None
        if _is_plain_byte_level_bpe(config := json.loads(tokenizer_json)):
            byte_lengths = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            byte_lengths |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.array(
                [byte_lengths.get(token_id, 0) for token_id in range(self.n_ids)],
                np.int32,
            )

    def __setstate__(self, state: dict) -> None:
        """When unpickled in a task, default to one thread and disable the word cache, which outlives the tokenizer."""
        vars(self).update(state)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)

    def encode(self, texts: pa.Array, dtype: np.dtype) -> list[np.ndarray]:
        if self._token_bytes is None:
            return self._encode_each(texts, dtype)
        data, offsets = to_flat_bytes(texts)
        is_boundary = _whitespace_start_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids, piece_offsets = to_flat_bytes(
            self._encode_pieces(pieces.dictionary, dtype).take(pieces.indices)
        )
        return [
            ids[start:end].view(dtype)
            for start, end in pairwise(piece_offsets[boundaries.searchsorted(offsets)])
        ]

    def _encode_each(self, texts: pa.Array, dtype: np.dtype) -> list[np.ndarray]:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in strings
        )
        return [np.array(encoding.ids, dtype) for encoding in encodings]

    def _encode_pieces(self, pieces: pa.Array, dtype: np.dtype) -> pa.Array:
        """Encode adjacent pieces in one call where BPE cannot merge them, then split the ids by token byte length."""
        data, offsets = to_flat_bytes(pieces)
        is_batch_start = ~_whitespace_start_mask(data)[offsets]
        is_batch_start[::_PIECES_PER_CALL] = True
        ids = np.concatenate(
            [
                np.zeros(0, dtype),
                *self._encode_each(
                    to_binary_array(data, offsets[is_batch_start]), dtype
                ),
            ]
        )
        return to_binary_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )
