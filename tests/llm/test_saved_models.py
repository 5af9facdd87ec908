import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support.rows import assert_tables_equal, frame
from vaultpulse.llm import saved_models
from vaultpulse.llm.language_id import fit_language_identifier
from vaultpulse.llm.language_model import TrainingConfig, fit_language_model
from vaultpulse.llm.quality import fit_quality_classifier

TEXT_GENERATORS = {language: TextGenerator(language) for language in ("north", "south")}
TRAINING_ROWS = [
    (doc_id, TEXT_GENERATORS[language].text(40), language)
    for doc_id, language in enumerate([*TEXT_GENERATORS] * 20)
]
HELD_OUT_ROWS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(generator.text(30) for generator in TEXT_GENERATORS.values()),
        ]
    )
)


@pytest.fixture(scope="module")
def classifier(spark):
    labels = frame(
        spark,
        "doc_id bigint, quality int",
        [(doc_id, doc_id % 2) for doc_id, *_ in TRAINING_ROWS],
    )
    return fit_quality_classifier(documents(spark, TRAINING_ROWS), labels)


@pytest.mark.parametrize("rows", [TRAINING_ROWS, []], ids=["trained", "empty"])
def test_language_identifier_round_trip_preserves_predictions(spark, folder, rows):
    model = fit_language_identifier(documents(spark, rows))
    docs = documents(spark, HELD_OUT_ROWS)
    saved_models.save_language_identifier(spark, model, folder)
    assert_tables_equal(
        saved_models.load_language_identifier(spark, folder).identify(docs),
        model.identify(docs),
    )


def test_language_model_round_trip_preserves_scores(spark, folder):
    model = fit_language_model(
        documents(spark, TRAINING_ROWS), TrainingConfig(rounds=1, broadcast_words=30)
    )
    saved_models.save_language_model(spark, model, folder)
    docs = documents(spark, HELD_OUT_ROWS)
    assert_tables_equal(
        saved_models.load_language_model(spark, folder).score(docs), model.score(docs)
    )


def test_quality_classifier_round_trip_preserves_scores(spark, folder, classifier):
    saved_models.save_quality_classifier(spark, classifier, folder)
    docs = documents(spark, HELD_OUT_ROWS)
    assert_tables_equal(
        saved_models.load_quality_classifier(spark, folder).score(docs),
        classifier.score(docs),
    )


def test_rejects_overwrite_wrong_model_type_and_feature_mismatch(
    spark, folder, classifier, monkeypatch
):
    saved_models.save_quality_classifier(spark, classifier, folder)
    with pytest.raises(ValueError, match="already holds"):
        saved_models.save_quality_classifier(spark, classifier, folder)
    with pytest.raises(ValueError, match="holds no language model"):
        saved_models.load_language_model(spark, folder)
    monkeypatch.setattr(saved_models, "statistic_names", lambda: ["n_bytes"])
    with pytest.raises(ValueError, match="other statistics"):
        saved_models.load_quality_classifier(spark, folder)
