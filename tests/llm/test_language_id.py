import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support.rows import (
    assert_rows_equal,
    assert_tables_equal,
    index_by_key,
    records,
)
from vaultpulse.llm import language_id
from vaultpulse.llm.language_id import fit_language_identifier

LANGUAGES = sorted(SYLLABLES)


def make_labelled_docs(seed, count, words):
    generators = {language: TextGenerator(language, seed) for language in LANGUAGES}
    return [
        (doc_id, generators[language].text(words), language)
        for doc_id, language in enumerate(LANGUAGES * count)
    ]


TRAINING_ROWS = make_labelled_docs(seed=0, count=20, words=50)


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_identify_language(text):
    counts = defaultdict(Counter)
    for _, train_text, language in TRAINING_ROWS:
        for order in range(6):
            counts[order, language].update(
                feature
                for word in train_text.split()
                for feature in features(word, order)
            )
    scores = np.zeros(len(LANGUAGES))
    for word in text.split():
        for order in (0, 5, 4, 3, 2, 1):
            tables = [counts[order, language] for language in LANGUAGES]
            if known := [
                feature
                for feature in features(word, order)
                if any(feature in table for table in tables)
            ]:
                scores += [
                    np.mean(
                        [
                            math.log(table[feature] / table.total() or 5e-7)
                            for feature in known
                        ]
                    )
                    for table in tables
                ]
                break
    likelihoods = np.exp(scores / math.sqrt(len(text.split())))
    return LANGUAGES[scores.argmax()], pytest.approx(
        likelihoods.max() / likelihoods.sum(), rel=1e-4
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(
        documents(
            spark, [*TRAINING_ROWS, (-1, "unlabelled", None), (None, None, "north")]
        )
    )


def test_identifies_language_of_held_out_texts(spark, identifier):
    rows = records(
        identifier.identify(
            documents(spark, make_labelled_docs(seed=1, count=100, words=4))
        )
    )
    assert all(row["lang_pred"] == row["lang"] and row["score"] > 0.9 for row in rows)


def test_unseen_words_back_off_to_shorter_ngrams(spark, identifier):
    texts = [
        "karimotusenvalheiny",
        "zaquékari",
        "jjoj",
        "ka za",
        "motu дане jjj",
        "ñ",
        "wolo hex",
    ]
    predictions = index_by_key(
        identifier.identify(documents(spark, enumerate(texts))), "text"
    )
    assert {
        text: (row["lang_pred"], row["score"]) for text, row in predictions.items()
    } == {text: reference_identify_language(text) for text in texts}


def test_texts_without_letters_are_undetermined(spark, identifier):
    texts = [None, "", " \n", "12 !?", "́", "🙂", "語", "ДАНЕ, 42!", "kari " * 100_000]
    predictions = (
        identifier.identify(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        *["und"] * 6,
        "east",
        "east",
        "north",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [*[0] * 6, 1 / 3, 1, 1], abs=0.01
    )


def test_keeps_only_confidently_identified_documents(spark, identifier):
    expected = [(1, "kari motu"), (1, "kari motu"), (None, "дане", None, None)]
    docs = with_conflicting_columns(
        documents(spark, [*expected, (2, None), (3, "123"), (4, "語")])
    )
    assert_tables_equal(
        identifier.keep_identified(docs),
        with_conflicting_columns(documents(spark, expected)),
    )


@pytest.mark.parametrize("known", [["north"], ["north", "east"]])
def test_rejects_languages_absent_from_training_data(spark, known):
    identifier = fit_language_identifier(
        documents(spark, [row for row in TRAINING_ROWS if row[2] in known])
    )
    rows = make_labelled_docs(seed=1, count=20, words=200)
    actual = identifier.keep_identified(documents(spark, rows))
    assert_rows_equal(
        actual.select("doc_id"), [row[:1] for row in rows if row[2] in known]
    )


def test_keeps_documents_with_rare_words_or_foreign_quotations(spark, identifier):
    text_gen = TextGenerator(seed=1)
    rare_words = text_gen.vocabulary[-400:]
    texts = [
        rare_words[0],
        " ".join(rare_words[:10]),
        " ".join([*rare_words, text_gen.text(400)]),
        f"{text_gen.text(200)} {'語 ' * 200}",
    ]
    assert identifier.keep_identified(
        documents(spark, enumerate(texts))
    ).count() == len(texts)


def test_batched_vocabulary_scoring_matches_unbatched(spark, identifier, monkeypatch):
    docs = documents(
        spark,
        [*make_labelled_docs(seed=2, count=10, words=6), (-1, None), (-2, "ka za")],
    )
    expected = [tuple(row.values()) for row in records(identifier.identify(docs))]
    monkeypatch.setattr(language_id, "_SCORES_AT_ONCE", 7 * len(LANGUAGES))
    assert_rows_equal(identifier.identify(docs), expected)


def test_max_entries_limits_model_size_across_languages(spark):
    identifier = fit_language_identifier(
        documents(spark, TRAINING_ROWS), max_entries=900
    )
    assert (
        sum(len(feature_table.gains) for feature_table in identifier.features.values())
        <= 900
    )
    rows = records(
        identifier.identify(
            documents(spark, make_labelled_docs(seed=1, count=10, words=30))
        )
    )
    assert all(row["lang_pred"] == row["lang"] for row in rows)


def test_downsampling_preserves_minority_language(spark):
    rows = [
        *((doc_id, f"kari {doc_id}", "north") for doc_id in range(2000)),
        (-1, "дане", "east"),
    ]
    identifier = fit_language_identifier(documents(spark, rows), docs_per_language=20)
    assert_rows_equal(
        identifier.identify(documents(spark, rows[-2:])).select("lang_pred"),
        [("north",), ("east",)],
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "word", None), (2, "12", None)])
    identifier = fit_language_identifier(docs)
    assert_rows_equal(
        identifier.identify(docs).select("lang_pred", "score"), [("und", 0.0)] * 2
    )
    assert_rows_equal(identifier.keep_identified(docs).select("doc_id"), [(1,)])
