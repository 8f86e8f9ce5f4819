"""Test that chunked and per-word tokenization match tokenizing the full text."""

import json
import random
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from downbeat.llm import queries
from downbeat.llm.corpus import DOCUMENTS
from downbeat.llm.encoding import Encoder, tokenizer_file
from downbeat.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, prose
from tests.support import data_dir, collect_sorted_rows

TOKENIZERS = [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x85",
    "\x1f",
    "e\u0301",
    "\u0323",
    "J\u030c",
]
EDGE_CASE_STRINGS += "' 'll s l word <|endoftext|> <|startoftext|> <| |> 12 ! , _ É Σ İ × ß 漢 😀".split()


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(tokenizer_file(name)).read_text())


def encode_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=30
        ).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_token_ids(name, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(library(queries.COUNTING_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    prefix_space_encoder = Encoder(json.dumps(config))
    assert (
        prefix_space_encoder.encode(pa.array(["a\nb c"]))[0].tolist()
        == prefix_space_encoder.tokenizer.encode("a\nb c").ids
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_are_exact_regardless_of_chunk_boundaries(spark, name):
    rng = random.Random(3)
    rows = EDGE_CASE_DOCUMENTS + [
        (i, "".join(rng.choices(EDGE_CASE_STRINGS, k=5 * i))) for i in range(120)
    ]
    counts = count_tokens(
        documents(spark, rows), tokenizer_file(name), chunk_chars=97, overlap=64
    )
    assert bag(counts, "doc_id", "n_bytes", "n_tokens") == Counter(
        (doc_id, len((text or "").encode()), len(encode_token_ids(name, text)))
        for doc_id, text in rows
    )


def test_overlap_increases_only_when_chunks_fail_to_align(spark):
    texts = [
        prose(4000, 1),
        f"{prose(2000, 2)} {'a' * 500} {prose(2000, 3)}",
        "ab" * 3000,
        " " * 3000,
    ]
    name = queries.COUNTING_TOKENIZER
    counts = count_tokens(
        documents(spark, list(enumerate(texts))),
        tokenizer_file(name),
        chunk_chars=200,
        overlap=100,
    )
    _, token_counts, chunk_counts = zip(
        *collect_sorted_rows(counts, "doc_id", "n_tokens", "n_chunks")
    )

    assert list(token_counts) == [len(encode_token_ids(name, text)) for text in texts]
    assert chunk_counts == (
        len(range(100, len(texts[0]), 200)),
        len(range(800, len(texts[1]), 800)),
        1,
        1,
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), tokenizer_file(TOKENIZERS[0])).isEmpty()


def test_query_matches_reference_tokenizer(spark):
    input_dir = data_dir("sf0.01")
    expected_counts = [
        (
            doc_id,
            len(text.encode()),
            len(encode_token_ids(queries.COUNTING_TOKENIZER, text)),
        )
        for doc_id, text in collect_sorted_rows(
            DOCUMENTS.read(spark, input_dir), "doc_id", "text"
        )
    ]
    rows = collect_sorted_rows(queries.document_token_counts(spark, input_dir))
    assert [row[:4] for row in rows] == [
        (*row, row[2] > 1024) for row in expected_counts
    ]
    assert max(row[4] for row in rows) > 1
