import random
import re
import unicodedata
from itertools import dropwhile, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS
from vaultpulse.llm.language_model import tokenize_with_keys
from vaultpulse.llm.latent_space import TERM_BUCKETS, Passages
from vaultpulse.llm.near_dedup import SimilarityConfig
from vaultpulse.llm.tasks import chunk_slices
from vaultpulse.llm.words import LETTERS, EncodedWords


def random_texts():
    rng = random.Random(0)
    return [
        "".join(rng.choices(" \t\n\x0b\x1c\xa0aBÉя語1.…́🙂", k=rng.randrange(9)))
        for _ in range(5000)
    ]


def to_lists(words):
    flat = words.vocabulary.take(words.codes).to_pylist()
    return [flat[start:end] for start, end in pairwise(words.offsets)]


def reference_letter_runs(text):
    runs = (
        run
        for is_letter_or_mark, run in groupby(
            text.lower(), lambda char: unicodedata.category(char)[0] in "LM"
        )
        if is_letter_or_mark
    )
    return list(
        filter(
            None,
            ("".join(dropwhile(lambda char: not char.isalpha(), run)) for run in runs),
        )
    )


def test_word_splitting_matches_reference_implementations():
    texts = random_texts()
    chunk = pa.array(["before", *texts])[1:]
    assert to_lists(EncodedWords.between_spaces(chunk)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    assert to_lists(EncodedWords.normalized(chunk, LETTERS)) == [
        reference_letter_runs(text) for text in texts
    ]


@pytest.mark.parametrize(
    "text", EDGE_CASE_TEXTS[1:], ids=range(1, len(EDGE_CASE_TEXTS))
)
def test_handles_chunk_with_single_edge_case_text(text):
    chunk = pa.array([text])
    assert [len(column) for column in SimilarityConfig().sketches(chunk)] == [1, 1, 1]
    assert (
        len(Passages.of(chunk).norms(np.ones(TERM_BUCKETS, np.float32)))
        == len(tokenize_with_keys(chunk)[0].lengths)
        == 1
    )


def test_chunks_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * size for size in [0] * 50 + [9000, 10, 3000, 3000, 3000]])
    parts = chunk_slices(texts, size=4096)
    assert [
        text for part in parts for text in texts[part].to_pylist()
    ] == texts.to_pylist()
    assert all(
        len(texts[part]) <= 8 and len("".join(texts[part][1:].to_pylist())) < 4096
        for part in parts
    )
    assert chunk_slices(texts[:0]) == []
