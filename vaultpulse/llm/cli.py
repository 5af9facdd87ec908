"""Prepare a text corpus one step at a time, from Parquet to Parquet."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vaultpulse.cli.commands import Commands, option, run_command
from vaultpulse.llm import saved_models
from vaultpulse.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from vaultpulse.llm.exact_dedup import drop_exact_copies, exact_groups
from vaultpulse.llm.html_text import extract_main_text
from vaultpulse.llm.language_id import fit_language_identifier
from vaultpulse.llm.language_model import fit_language_model
from vaultpulse.llm.line_dedup import remove_repeated_lines
from vaultpulse.llm.mixing import named_weights, plan_mix
from vaultpulse.llm.near_dedup import drop_near_copies, near_duplicate_groups
from vaultpulse.llm.quality import fit_quality_classifier
from vaultpulse.llm.tables import repartition_small_input
from vaultpulse.llm.token_shards import read_token_shards, write_token_shards
from vaultpulse.llm.tokenizing import default_tokenizer_path
from vaultpulse.sources.batch_table import open_table, publish

commands = Commands()

_DOCS_ARG = option("docs", "Parquet with doc_id and text")
_OUT_ARG = option(
    "out", "the folder for the result, which replaces that of an earlier run"
)
_MODEL_ARG = option("model", "the folder of the model")
_SHARDS_ARG = option("shards", "the folder of the token shards")
_REPORT_OPTION = option(
    "--report",
    "write the verdict on every document instead of those that stay",
    action="store_true",
)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_input(open_table(spark, path))


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    if not 0 <= float(weight) < math.inf:
        raise ValueError(text)
    return source, float(weight)


@commands(option("pages", "Parquet with a column html"), _OUT_ARG)
def extract_text(spark: SparkSession, pages: str, out: str) -> None:
    """Extract the main text from web pages and drop the HTML."""
    publish(extract_main_text(_read(spark, pages)).drop("html"), out)


@commands(_DOCS_ARG, _MODEL_ARG)
def train_languages(spark: SparkSession, docs: str, model: str) -> None:
    """Train a language identifier on the labels in the lang column."""
    saved_models.save_language_identifier(
        spark, fit_language_identifier(_read(spark, docs)), model
    )


@commands(_DOCS_ARG, _MODEL_ARG, _OUT_ARG, _REPORT_OPTION)
def identify_languages(
    spark: SparkSession, docs: str, model: str, out: str, report: bool
) -> None:
    """Keep the documents whose language the model identifies with confidence."""
    identifier = saved_models.load_language_identifier(spark, model)
    publish(
        (identifier.identify if report else identifier.keep_identified)(
            _read(spark, docs)
        ),
        out,
    )


@commands(_DOCS_ARG, _OUT_ARG, _REPORT_OPTION)
def dedup_exact(spark: SparkSession, docs: str, out: str, report: bool) -> None:
    """Remove exact duplicates, keeping one document per distinct text."""
    publish((exact_groups if report else drop_exact_copies)(_read(spark, docs)), out)


@commands(_DOCS_ARG, _OUT_ARG, _REPORT_OPTION)
def dedup_near(spark: SparkSession, docs: str, out: str, report: bool) -> None:
    """Remove near-duplicates, keeping one document per group."""
    publish(
        (near_duplicate_groups if report else drop_near_copies)(_read(spark, docs)), out
    )


@commands(
    _DOCS_ARG,
    _OUT_ARG,
    option("--lines", "how many lines in a row make a repeat", type=int, default=3),
)
def dedup_lines(spark: SparkSession, docs: str, out: str, lines: int) -> None:
    """Remove duplicate spans of consecutive lines, keeping the first occurrence."""
    publish(remove_repeated_lines(_read(spark, docs), lines), out)


@commands(
    _DOCS_ARG,
    option("labels", "Parquet with doc_id and a column of 0 and 1"),
    _MODEL_ARG,
    option("--label", "the name of that column", default="quality"),
)
def train_quality(
    spark: SparkSession, docs: str, labels: str, model: str, label: str
) -> None:
    """Train a binary document quality classifier."""
    classifier = fit_quality_classifier(
        _read(spark, docs), open_table(spark, labels), label
    )
    saved_models.save_quality_classifier(spark, classifier, model)


@commands(_DOCS_ARG, _MODEL_ARG, _OUT_ARG)
def score_quality(spark: SparkSession, docs: str, model: str, out: str) -> None:
    """Add each document's predicted probability of being high quality."""
    publish(
        saved_models.load_quality_classifier(spark, model).score(_read(spark, docs)),
        out,
    )


@commands(_DOCS_ARG, _MODEL_ARG)
def train_lm(spark: SparkSession, docs: str, model: str) -> None:
    """Train a language model on all documents."""
    saved_models.save_language_model(
        spark, fit_language_model(_read(spark, docs)), model
    )


@commands(_DOCS_ARG, _MODEL_ARG, _OUT_ARG)
def score_lm(spark: SparkSession, docs: str, model: str, out: str) -> None:
    """Compute the log probability of each document under a language model."""
    publish(
        saved_models.load_language_model(spark, model).score(_read(spark, docs)), out
    )


@commands(
    _DOCS_ARG,
    option("benchmark", "Parquet with item_id, text and perhaps answer"),
    _OUT_ARG,
    _REPORT_OPTION,
    option(
        "--overlap",
        "the share of an item that must recur in order",
        type=float,
        default=LeakSearchConfig.min_overlap,
    ),
)
def decontaminate(
    spark: SparkSession,
    docs: str,
    benchmark: str,
    out: str,
    report: bool,
    overlap: float,
) -> None:
    """Drop the documents that contain a benchmark item."""
    transform = find_leaks if report else drop_contaminated
    publish(
        transform(
            _read(spark, docs),
            open_table(spark, benchmark),
            LeakSearchConfig(min_overlap=overlap),
        ),
        out,
    )


@commands(
    _DOCS_ARG,
    _OUT_ARG,
    option(
        "weights",
        "sources that are not named are left out",
        nargs="+",
        type=source_weight,
        metavar="SOURCE=N",
    ),
    _REPORT_OPTION,
    option(
        "--budget",
        "the words of the mix, as a multiple of all words",
        type=float,
        default=1.0,
    ),
    option("--repeats", "how often a document may be taken", type=int, default=3),
)
def mix(
    spark: SparkSession,
    docs: str,
    out: str,
    weights: Sequence[tuple],
    report: bool,
    budget: float,
    repeats: int,
) -> None:
    """Downsample or upsample documents so that each source has its target share of the word count."""
    docs_df = _read(spark, docs)
    plan = plan_mix(docs_df, named_weights(dict(weights)), [budget], repeats)
    publish(plan.report(budget) if report else plan.apply(docs_df, budget), out)


@commands(
    _DOCS_ARG,
    _SHARDS_ARG,
    option(
        "--tokenizer",
        "a file of the tokenizers library; by default the byte BPE in TOKENIZER_DIR",
        metavar="FILE",
    ),
    option("--end-id", "the id that ends each document", type=int, default=0),
)
def write_tokens(
    spark: SparkSession, docs: str, shards: str, tokenizer: str | None, end_id: int
) -> None:
    """Write the documents as compressed token ids."""
    write_token_shards(
        open_table(spark, docs), shards, tokenizer or default_tokenizer_path(), end_id
    )


@commands(_SHARDS_ARG, option("doc_ids", "the documents to read", nargs="+", type=int))
def show_tokens(spark: SparkSession, shards: str, doc_ids: Sequence[int]) -> None:
    """Print the token ids of the given documents without decompressing any others."""
    for row in sorted(
        read_token_shards(spark, shards, doc_ids).collect(), key=lambda row: row.start
    ):
        print(f"{row.doc_id}:", *np.frombuffer(row.ids, "<u4").tolist())


def main(argv: Sequence[str] | None = None) -> None:
    run_command("vaultpulse.llm", __doc__, [commands], argv)
