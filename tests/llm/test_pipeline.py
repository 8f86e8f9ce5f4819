"""Test that each corpus pipeline stage drops exactly the documents it is expected to reject."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from downbeat.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from downbeat.llm.queries import PACKING_TOKENIZER
from tests.llm.support import documents, prose
from tests.llm.test_language import FOREIGN_CHAR_MAP
from tests.llm.test_token_counts import encode_token_ids
from tests.support import make_arrow_table, collect_sorted_rows

QUESTION = prose(20, "question")
CLEAN_DOCUMENTS = [(i, prose(120, i), "plain") for i in range(60)]
CLEAN_DOCUMENTS += [
    (100 + i, prose(120, -i).translate(FOREIGN_CHAR_MAP), "foreign") for i in range(30)
]
# Synthetic documents that each stage should reject.
REJECTED_BY_STAGE = {
    "language_id": [
        (200, None, None),
        (201, "", "plain"),
        (202, "12 34", None),
        (None, "совсем другой язык", None),
    ],
    "toxicity": [
        (seed, f"{prose(50, seed)} idiot. {prose(9, -seed)} moron", "plain")
        for seed in range(300, 330)
    ],
    "near_duplicates": [
        CLEAN_DOCUMENTS[0],
        (400, CLEAN_DOCUMENTS[1][1].upper(), None),
        (401, f"{CLEAN_DOCUMENTS[2][1]} bake", None),
    ],
    "decontamination": [(500, f"{prose(20_000, 'leak')} {QUESTION}", None)],
}
ROWS = [
    (*row, None, None)
    for rows in (CLEAN_DOCUMENTS, *REJECTED_BY_STAGE.values())
    for row in rows
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [
        (row[0], None, int(row not in CLEAN_DOCUMENTS))
        for row in CLEAN_DOCUMENTS + REJECTED_BY_STAGE["toxicity"][:24]
    ]
    for source, rows in (
        (DOCUMENTS, ROWS),
        (LABELS, labels),
        (BENCHMARK, [(1, QUESTION)]),
    ):
        pq.write_table(make_arrow_table(source.schema, rows), source.path(input_dir))
    return input_dir


def test_pipeline_drops_expected_rows_per_stage_and_packs_remainder(
    spark, tables, monkeypatch
):
    input_counts = {}

    def instrument_stage(name, stage):
        def run(spark, docs, input_dir):
            assert docs.dtypes == DOCUMENTS.read(spark, input_dir).dtypes
            input_counts[name] = docs.count()
            return stage(spark, docs, input_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed_counts = corpus_pipeline.run(spark, tables).groupBy("doc_id").sum("length")

    counts = list(input_counts.values())
    dropped_counts = {
        name: before - after
        for name, before, after in zip(input_counts, counts, counts[1:])
    }
    assert dropped_counts == {
        name: len(rows) for name, rows in REJECTED_BY_STAGE.items()
    }
    assert collect_sorted_rows(packed_counts) == [
        (doc_id, len(encode_token_ids(PACKING_TOKENIZER, text)) + 1)
        for doc_id, text, _ in CLEAN_DOCUMENTS
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:2])
def test_classifier_stages_preserve_extra_columns(spark, tables, name, stage):
    docs = documents(
        spark, [row[:2] for row in CLEAN_DOCUMENTS[:2] * 2 + REJECTED_BY_STAGE[name]]
    )
    assert collect_sorted_rows(stage(spark, docs, tables)) == collect_sorted_rows(
        docs.filter("doc_id < 2")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    for source in (DOCUMENTS, LABELS, BENCHMARK):
        pq.write_table(make_arrow_table(source.schema, []), source.path(str(tmp_path)))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
