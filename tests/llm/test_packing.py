"""Test that sequence packing is lossless and places similar documents together."""

import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest

from downbeat.llm import queries
from downbeat.llm.corpus import DOCUMENTS
from downbeat.llm.encoding import tokenizer_file
from downbeat.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, prose
from tests.llm.test_token_counts import encode_token_ids
from tests.support import data_dir, collect_sorted_rows

TOKENIZER_NAME = queries.PACKING_TOKENIZER
END, PAD, LENGTH = 70_000, 70_001, 64


def pack(docs):
    return pack_documents(docs, tokenizer_file(TOKENIZER_NAME), END, LENGTH)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1)) == {1}


def test_packs_each_document_once_regardless_of_partitioning(spark):
    rows = EDGE_CASE_DOCUMENTS + [(i, prose(i, i % 5)) for i in range(60)]
    docs = documents(spark, rows)
    segments = pack(docs)
    sequences = collect_sorted_rows(
        assemble_sequences(segments, PAD, LENGTH), "sequence_id", "ids", "n_tokens"
    )

    assert [row[0] for row in sequences] == list(range(len(sequences)))
    assert {len(row[1]) for row in sequences} == {4 * LENGTH} and {
        row[2] for row in sequences[:-1]
    } == {LENGTH}
    token_stream = np.frombuffer(b"".join(row[1] for row in sequences), "<u4")
    *unpacked, padding = np.split(token_stream, np.flatnonzero(token_stream == END) + 1)
    assert Counter(tuple(ids[:-1]) for ids in unpacked) == Counter(
        tuple(encode_token_ids(TOKENIZER_NAME, text)) for _, text in rows
    )
    assert set(padding) <= {PAD}
    assert bag(pack(docs.repartition(5))) == bag(segments)


def test_packs_same_topic_documents_together(spark):
    topics = [
        "cat dog horse sheep goat cow",
        "star moon planet comet orbit sun",
        "bread soup rice pasta salt oil",
    ]
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(topics[i % 3].split(), 200))) for i in range(90)]
    first_segments = collect_sorted_rows(
        pack(documents(spark, rows)).filter("start = 0"),
        "sequence_id",
        "offset",
        "hilbert_key",
        "doc_id",
    )

    assert [row[2] for row in first_segments] == sorted(
        row[2] for row in first_segments
    )
    assert len(list(groupby(row[3] % 3 for row in first_segments))) <= 8


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, [])).isEmpty()


def test_query_segments_cover_documents_and_sequences_contiguously(spark):
    input_dir = data_dir("sf0.001")
    token_ids_by_doc = {
        doc_id: [*encode_token_ids(TOKENIZER_NAME, text), 1]
        for doc_id, text, *_ in collect_sorted_rows(DOCUMENTS.read(spark, input_dir))
    }
    position, packed_counts = 0, Counter()
    for segment in (
        queries.packed_sequences(spark, input_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = np.array(token_ids_by_doc[segment.doc_id], "<u4")
        assert (segment.sequence_id, segment.offset) == divmod(
            position, 2048
        ) and segment.offset + segment.length <= 2048
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        position += segment.length
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
