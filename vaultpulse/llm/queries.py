"""Queries that run each corpus operator on a full table with default settings. Each takes (spark, tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, get, length, size

from vaultpulse.llm.decontamination import find_leaks
from vaultpulse.llm.documents import in_fold
from vaultpulse.llm.exact_dedup import exact_groups
from vaultpulse.llm.html_text import extract_main_text
from vaultpulse.llm.language_id import fit_language_identifier
from vaultpulse.llm.language_model import fit_language_model
from vaultpulse.llm.line_dedup import remove_repeated_lines
from vaultpulse.llm.mixing import cycled_weights, plan_mix
from vaultpulse.llm.near_dedup import near_duplicate_groups
from vaultpulse.llm.quality import fit_quality_classifier
from vaultpulse.llm.tables import read_corpus_table, repartition_small_input
from vaultpulse.llm.token_shards import read_token_shards, write_token_shards
from vaultpulse.llm.tokenizing import default_tokenizer_path
from vaultpulse.sources.storage import create_work_folder

SOURCE_WEIGHTS = (5, 2, 1)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_small_input(read_corpus_table(spark, tables, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read token shards and return each document's start offset, token count and CRC-32 of its token ids."""
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    return exact_groups(_documents(spark, tables))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's log probability, holding out one seventh of the documents from training."""
    docs = _documents(spark, tables)
    held_out = in_fold(7, 2)
    scores = fit_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the item with the highest overlap."""
    doc_leaks = find_leaks(
        _documents(spark, tables), read_corpus_table(spark, tables, "benchmark")
    )
    n_items = size("leaks")
    top_match = get("leaks", 0)
    match_cols = (top_match[name].alias(name) for name in ("item_id", "overlap"))
    return doc_leaks.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        *match_cols,
    )


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the representative."""
    return near_duplicate_groups(_documents(spark, tables))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs = _documents(spark, tables)
    held_out = in_fold(3, 1)
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, tables, "labels").filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to token shards, then read the shards back and return per-document digests."""
    folder = create_work_folder(spark, "tokens")
    write_token_shards(
        read_corpus_table(spark, tables, "documents"), folder, default_tokenizer_path()
    )
    return token_digests(spark, folder)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = _documents(spark, tables)
    held_out = in_fold(5, 0)
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "learned"
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix with round-robin source weights 5, 2, 1."""
    return plan_mix(_documents(spark, tables), cycled_weights(*SOURCE_WEIGHTS)).report()


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(
        repartition_small_input(read_corpus_table(spark, tables, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove duplicate three-line spans from the documents, keeping the first occurrence."""
    return remove_repeated_lines(_documents(spark, tables)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
