"""Test compression-based language identification: held-out accuracy and rejection of uncertain predictions."""

import zlib

import pytest
from pyspark.sql import functions as F

from downbeat.llm import queries
from downbeat.llm.corpus import DOCUMENTS
from downbeat.llm.language import fit_language_model, identify_languages
from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, prose
from tests.support import data_dir, collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
# Derive a second synthetic language from the first by character substitution.
FOREIGN_CHAR_MAP = str.maketrans("abeiklmnorstuvzh", "ôpyäqwjgéxcdüfßç")


def make_examples(*languages):
    texts = [prose(150, seed) for seed in range(30)]
    return [
        (lang, text.translate(FOREIGN_CHAR_MAP) if lang == "foreign" else text)
        for lang in languages
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "unlabelled"), ("numbers", "123"), ("silent", None)]
    return fit_language_model(
        documents(
            spark, make_examples("plain", "foreign") + invalid_rows, LABELLED_SCHEMA
        )
    )


def predict_languages(spark, model, texts):
    return [
        row[1:]
        for row in collect_sorted_rows(
            identify_languages(documents(spark, list(enumerate(texts))), model)
        )
    ]


def test_prediction_uses_full_text_and_ignores_case_and_non_letters(spark, model):
    noisy_uppercase = prose(60, "new").upper().replace(" ", "!!! 42 ")
    mostly_foreign = (
        f"{prose(2000, 'start')} {prose(20_000, 'rest').translate(FOREIGN_CHAR_MAP)}"
    )
    predictions = predict_languages(spark, model, [noisy_uppercase, mostly_foreign])
    assert [(language, rejected) for language, _, rejected in predictions] == [
        ("plain", False),
        ("foreign", False),
    ]


def test_unknown_script_is_rejected_and_text_without_letters_is_undetermined(
    spark, model
):
    unknown_script, *non_alphabetic = predict_languages(
        spark,
        model,
        ["это совсем другой язык и другие буквы", None, "", "12 + 3 😀 \u0301"],
    )
    assert unknown_script[0] in ("plain", "foreign") and unknown_script[2]
    assert non_alphabetic == [("und", 0.0, True)] * 3


def test_scores_every_edge_case_row(spark, model):
    result = identify_languages(documents(spark, EDGE_CASE_DOCUMENTS), model)
    assert bag(result.filter("score between 0 and 1"), "doc_id") == bag(
        documents(spark, EDGE_CASE_DOCUMENTS), "doc_id"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("languages", "expected"),
    [
        ((), ("und", True)),
        (("only",), ("only", False)),
        (("twin", "other"), ("other", True)),
    ],
)
def test_handles_empty_model_single_language_and_ties(spark, languages, expected):
    model = fit_language_model(
        documents(spark, make_examples(*languages), LABELLED_SCHEMA)
    )
    ((language, _, rejected),) = predict_languages(spark, model, [prose(99, "x")])
    assert (language, rejected) == expected


def test_fit_ignores_row_order_and_duplicates(spark, model):
    assert (
        fit_language_model(
            documents(
                spark, make_examples("foreign", "plain", "plain")[::-1], LABELLED_SCHEMA
            )
        )
        == model
    )


def test_fit_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            documents(spark, make_examples("a", "b", "c"), LABELLED_SCHEMA),
            max_languages=2,
        )


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.1")
    result = queries.document_languages(spark, input_dir).join(
        DOCUMENTS.read(spark, input_dir), "doc_id"
    )
    rows = collect_sorted_rows(
        result.select(
            "doc_id", "held_out", F.col("lang_pred") == F.col("lang"), "rejected"
        )
    )
    held_out = [row for row in rows if row[1]]

    assert [row[1] for row in rows] == [
        zlib.crc32(str(row[0]).encode()) % 5 == 0 for row in rows
    ]
    assert sum(row[2] for row in held_out) > 0.99 * len(held_out)
    assert sum(row[3] for row in held_out) < 0.01 * len(held_out)
