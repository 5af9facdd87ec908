"""Synthetic text and documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import frame
from vaultpulse.llm.tables import CORPUS_SCHEMAS

SYLLABLES = {
    "north": "ka ri mo tu sen val hei ny pu lo".split(),
    "south": "za qué bi dro ño fe gua ché wo xi".split(),
    "east": "да не ко жи ша лу ве ро мы цу".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x00",
    "12 34 !?",
    "x",
    "́́",
    "🙂 🙂",
    "a b c",
    "é" * 70_000,
]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "score count size draw plan copy digest block bits document covered leaks first listed_id a.b".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator:
    """Generate random text in a synthetic language with Zipf-distributed word frequencies."""

    def __init__(self, language: str = "north", seed: int = 0):
        vocab_rng = random.Random(language)
        words = (
            "".join(vocab_rng.choices(SYLLABLES[language], k=1 + min(rank // 8, 4)))
            for rank in range(6000)
        )
        self.vocabulary = list(dict.fromkeys(words))
        self._weights = list(
            accumulate(1 / rank for rank in range(1, len(self.vocabulary) + 1))
        )
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.random.choice(self.vocabulary)
        return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from tuples of `document` arguments."""
    return frame(
        spark, CORPUS_SCHEMAS["documents"], [document(*row) for row in rows]
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))
