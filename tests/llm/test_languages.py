import zlib

import pyarrow as pa
import pytest

from smeltery.llm.languages import (
    LanguageModel,
    LanguageSettings,
    identify_languages,
    filter_by_language_confidence,
)
from smeltery.llm.queries import predicted_languages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_document,
    make_documents_df,
    prose,
)
from tests.support import rows

LANGUAGES = list(SYLLABLES)
FAST_SETTINGS = LanguageSettings(updates=400)
DOCS_WITHOUT_LETTERS = [
    doc for doc in EDGE_CASE_DOCUMENTS if not any(map(str.isalpha, doc[1] or ""))
]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        make_document(n, prose(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(240)
    ]
    return LanguageModel.fit(make_documents_df(spark, docs), FAST_SETTINGS)


@pytest.mark.parametrize("words", [2, 30, 20_000])
def test_held_out_texts_are_identified_and_accepted(model, words):
    languages = LANGUAGES * 10
    predictions = model.predict(
        pa.array([prose(500 + n, words, lang) for n, lang in enumerate(languages)]), 0.5
    )
    assert predictions.field("lang_pred").to_pylist() == languages
    assert all(predictions.field("accepted").to_pylist())


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    text = f"{prose(0, 3000, 'aa')} {prose(0, 9000, 'cc')}"
    single, batched = (
        model.predict(pa.array(texts), 0.5).to_pylist()
        for texts in (["ka é"], [text, "ka é", "sch"])
    )
    assert batched[0]["lang_pred"] == "cc"
    assert batched[1] == pytest.approx(single[0])


def test_unknown_script_is_rejected(model):
    predictions = model.predict(
        pa.array(["это совсем другой язык " * 50, "これは別の言語です"]), 0.5
    )
    assert set(predictions.field("lang_pred").to_pylist()) <= set(LANGUAGES)
    assert not any(predictions.field("accepted").to_pylist())


def test_confidence_is_calibrated_when_two_labels_share_a_language(spark):
    labels = ["aa", "twin", "bb"]
    docs = [
        make_document(n, prose(n, 80, "bb" if n % 3 == 2 else "aa"), labels[n % 3])
        for n in range(600)
    ]
    model = LanguageModel.fit(make_documents_df(spark, docs), FAST_SETTINGS)
    batches = [
        pa.array([prose(900 + n, 20, lang) for n in range(100)])
        for lang in ("aa", "bb")
    ]
    ambiguous, unambiguous = (model.predict(batch, 0.9) for batch in batches)
    assert (
        ambiguous.field("score").to_numpy().mean() < 0.65
        and sum(ambiguous.field("accepted").to_pylist()) <= 2
    )
    assert all(unambiguous.field("accepted").to_pylist())


def test_capped_training_sample_includes_rare_language(spark):
    docs = [make_document(n, prose(n, 50, "aa"), "aa") for n in range(900)] + [
        make_document(1, prose(1, 50, "cc"), "cc")
    ] * 500
    docs += [make_document(n, prose(n, 50, "bb"), "bb") for n in range(8)]
    model = LanguageModel.fit(
        make_documents_df(spark, docs), LanguageSettings(max_documents=45, updates=400)
    )
    predictions = model.predict(
        pa.array([prose(999, 40, lang) for lang in LANGUAGES]), 0.5
    )
    assert predictions.field("lang_pred").to_pylist() == LANGUAGES


def test_only_texts_without_letters_are_undetermined(odd_docs):
    model = LanguageModel.fit(odd_docs, FAST_SETTINGS)
    predictions_df = identify_languages(odd_docs, model)
    assert rows(predictions_df.select("doc_id")) == rows(
        doc[:1] for doc in EDGE_CASE_DOCUMENTS
    )
    assert rows(predictions_df.filter("lang_pred = 'und'")) == rows(
        (doc[0], "und", 0, False) for doc in DOCS_WITHOUT_LETTERS
    )
    filtered_df = filter_by_language_confidence(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert rows(filtered_df.select("doc_id")) == rows(
        predictions_df.filter("accepted").select("doc_id")
    )


def test_model_without_labels_rejects_only_texts_without_letters(odd_docs, no_docs):
    model = LanguageModel.fit(no_docs)
    assert identify_languages(no_docs, model).isEmpty()
    assert filter_by_language_confidence(odd_docs, model).count() == len(
        EDGE_CASE_DOCUMENTS
    ) - len(DOCS_WITHOUT_LETTERS)


def test_query_is_accurate_on_held_out_split(spark, small_export, sample_docs):
    expected_languages = {doc_id: lang for doc_id, _, lang, *_ in sample_docs}
    predictions = predicted_languages(spark, small_export).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == expected_languages[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(expected_languages) and sum(
        is_correct
    ) >= 0.95 * len(is_correct)
