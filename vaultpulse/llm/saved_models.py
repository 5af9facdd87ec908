"""Save and load fitted models so that later crawls are scored consistently.

A model is a folder with one NumPy archive of plain arrays, named after the model type and committed last.
Nothing is pickled, so loading a model executes no code. Saved models are never overwritten.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from vaultpulse.llm.boosted_trees import TreeEnsemble
from vaultpulse.llm.files import resolve_folder
from vaultpulse.llm.language_id import FEATURE_KINDS, FeatureTable, LanguageIdentifier
from vaultpulse.llm.language_model import LanguageModel, Predictor
from vaultpulse.llm.log_bilinear import LogBilinear
from vaultpulse.llm.quality import QualityClassifier, statistic_names
from vaultpulse.sources import storage
from vaultpulse.sources.batch_table import open_table, publish


def _require_no_model(spark: SparkSession, folder: str) -> None:
    if storage.glob_paths(spark, folder, "*.npz"):
        raise ValueError(f"{folder} already holds a model")


def _save(
    spark: SparkSession, folder: str, kind: str, arrays: Mapping[str, object]
) -> None:
    _require_no_model(spark, folder)
    np.savez_compressed(archive := io.BytesIO(), **arrays)
    storage.make_folder(spark, folder)
    file_system, path = resolve_folder(storage.qualify_path(spark, folder))
    with file_system.open_output_stream(
        temp_path := f"{path}/_{uuid.uuid4().hex}"
    ) as file:
        file.write(archive.getbuffer())
    file_system.move(temp_path, f"{path}/{kind}.npz")


def _load(spark: SparkSession, folder: str, kind: str) -> dict[str, np.ndarray]:
    if not storage.glob_paths(spark, folder, f"{kind}.npz"):
        raise ValueError(f"{folder} holds no {kind.replace('_', ' ')}")
    file_system, path = resolve_folder(storage.qualify_path(spark, folder))
    with file_system.open_input_file(f"{path}/{kind}.npz") as file, np.load(
        io.BytesIO(file.read())
    ) as archive:
        return {
            name: values if values.ndim else values.item()
            for name, values in archive.items()
        }


def _to_prefixed_fields(
    prefix: object, part: object, without: str = ""
) -> dict[str, object]:
    """Return a model component's fields keyed as `<prefix>.<name>`, the format `_from_prefixed_fields` reads."""
    return {
        f"{prefix}.{name}": value
        for name, value in vars(part).items()
        if name != without
    }


def _from_prefixed_fields(
    prefix: object, arrays: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    return {
        name.partition(".")[2]: values
        for name, values in arrays.items()
        if name.startswith(f"{prefix}.")
    }


def save_language_identifier(
    spark: SparkSession, model: LanguageIdentifier, folder: str
) -> None:
    arrays = {"languages": model.languages, "coverage": model.coverage}
    for kind, features in model.features.items():
        arrays |= _to_prefixed_fields(kind, features)
    _save(spark, folder, "language_identifier", arrays)


def load_language_identifier(spark: SparkSession, folder: str) -> LanguageIdentifier:
    arrays = _load(spark, folder, "language_identifier")
    features = {
        kind: FeatureTable(**fields)
        for kind in FEATURE_KINDS
        if (fields := _from_prefixed_fields(kind, arrays))
    }
    return LanguageIdentifier(
        arrays["languages"].tolist(), arrays["coverage"], features
    )


def save_quality_classifier(
    spark: SparkSession, model: QualityClassifier, folder: str
) -> None:
    _save(
        spark,
        folder,
        "quality_classifier",
        {
            "statistics": statistic_names(),
            **_to_prefixed_fields("forest", model.forest),
        },
    )


def load_quality_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    arrays = _load(spark, folder, "quality_classifier")
    if arrays["statistics"].tolist() != statistic_names():
        raise ValueError(
            f"the classifier in {folder} was fitted on other statistics; fit it again"
        )
    return QualityClassifier(TreeEnsemble(**_from_prefixed_fields("forest", arrays)))


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save the language model. Rare-word counts grow with the corpus, so they go in a table next to the archive."""
    _require_no_model(spark, folder)
    publish(model.rare_counts, f"{folder}/rare_counts")
    arrays = _to_prefixed_fields(
        "predictor", model.predictor, without="network"
    ) | _to_prefixed_fields("network", model.predictor.network)
    _save(
        spark,
        folder,
        "language_model",
        {"tokens": [model.train_tokens, model.distinct_tokens], **arrays},
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    arrays = _load(spark, folder, "language_model")
    predictor = Predictor(
        **_from_prefixed_fields("predictor", arrays),
        network=LogBilinear(**_from_prefixed_fields("network", arrays)),
    )
    return LanguageModel(
        predictor,
        open_table(spark, f"{folder}/rare_counts"),
        *arrays["tokens"].tolist(),
    )
