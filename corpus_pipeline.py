"""Build tokenized training shards from a table of documents.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the input table directory. A stage consumes
the full output of the previous stage, and every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py TABLES OUT [--stages FOLDER]
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from vaultpulse.llm.decontamination import drop_contaminated
from vaultpulse.llm.language_id import fit_language_identifier
from vaultpulse.llm.mixing import cycled_weights, plan_mix
from vaultpulse.llm.near_dedup import drop_near_copies
from vaultpulse.llm.queries import SOURCE_WEIGHTS, token_digests
from vaultpulse.llm.tables import read_corpus_table, repartition_small_input
from vaultpulse.llm.token_shards import has_token_shards, write_token_shards
from vaultpulse.llm.tokenizing import default_tokenizer_path
from vaultpulse.session import build_session
from vaultpulse.sources import versions
from vaultpulse.sources.batch_table import open_table, publish
from vaultpulse.sources.storage import (
    qualify_path,
    read_text_files,
    create_work_folder,
    write_text_file,
)

# Config key for a new shard output directory. If unset, the shards only last until the application exits.
TOKEN_FOLDER = "spark.vaultpulse.tokenFolder"
# Config key for the directory where stage outputs are persisted, so that an interrupted run can resume.
STAGE_FOLDER = "spark.vaultpulse.stageFolder"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match any corpus language."""
    return fit_language_identifier(docs).keep_identified(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return plan_mix(docs, cycled_weights(*SOURCE_WEIGHTS)).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return per-document digests computed from the written files."""
    token_dir = spark.conf.get(TOKEN_FOLDER, None) or create_work_folder(
        spark, "tokens"
    )
    is_resumed = spark.conf.get(STAGE_FOLDER, None) and has_token_shards(
        spark, token_dir
    )
    if not is_resumed:
        write_token_shards(docs, token_dir, default_tokenizer_path())
    return token_digests(spark, token_dir)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def _prepare_stage_folder(spark: SparkSession, sf_dir: str) -> str:
    """Return the stage output directory. A persistent one can only be reused with the same input and shard paths."""
    stage_dir, token_dir = (
        spark.conf.get(key, None) for key in (STAGE_FOLDER, TOKEN_FOLDER)
    )
    if not stage_dir:
        return create_work_folder(spark, "stages")
    run_signature = " to ".join(
        qualify_path(spark, path) for path in (sf_dir, token_dir) if path
    )
    stored_signatures = read_text_files(spark, stage_dir)
    if not stored_signatures:
        if token_dir and has_token_shards(spark, token_dir):
            raise ValueError(f"{token_dir} already holds token shards")
        write_text_file(spark, stage_dir, run_signature)
    elif stored_signatures != [run_signature]:
        raise ValueError(
            f"{stage_dir} holds the stages of another run: {stored_signatures[0]}"
        )
    return stage_dir


def run_stages(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and persisted output, running only the stages with no committed output."""
    stage_dir = _prepare_stage_folder(spark, sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = f"{stage_dir}/{name}"
        if versions.list_committed_versions(spark, table_path):
            docs = open_table(spark, table_path)
        else:
            docs = publish(
                stage(spark, repartition_small_input(docs), sf_dir), table_path
            )
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, persisting each output as Parquet in the shared directory."""
    *_, (_, digests_df) = run_stages(spark, sf_dir)
    return digests_df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the token shards")
    parser.add_argument(
        "--stages",
        metavar="FOLDER",
        help="keep each stage's result here, and resume from there",
    )
    args = parser.parse_args()
    spark = build_session()
    spark.conf.set(TOKEN_FOLDER, args.out)
    if args.stages:
        spark.conf.set(STAGE_FOLDER, args.stages)
    for name, stage_df in run_stages(spark, args.tables):
        print(f"{name}: {stage_df.count()} documents")


if __name__ == "__main__":
    main()
