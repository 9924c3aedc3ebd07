"""Tests for backtracking encoding and for decoding, using the SentencePiece library as the reference."""

from __future__ import annotations

import hashlib
import os
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from emberwatch.llm import piece_model
from emberwatch.llm.corpus import read_table
from emberwatch.llm.jobs import PIECE_MODEL_FILE, piece_round_trip
from emberwatch.llm.piece_encoding import decode_documents, encode_documents
from emberwatch.llm.piece_model import PieceModel
from tests.llm.support import to_sorted_tuples, documents, make_edge_case_rows
from tests.support import make_df, values

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\t",
    "\r",
    "\0",
    "the",
    "ing",
    "a",
    "e",
    "-",
    "==",
    "<s>",
    "<0x41>",
    "�",
]


@pytest.fixture(scope="module")
def path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"


@pytest.fixture(scope="module")
def model(path) -> PieceModel:
    return PieceModel(path)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@settings(deadline=None, database=None, max_examples=500)
@given(parts=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30))
def test_encode_matches_sentencepiece_on_arbitrary_text(model, library, parts):
    text = "".join(parts)
    assert model.encode(pa.array([text]), True, True).to_pylist() == [
        library.encode(text, add_bos=True, add_eos=True)
    ]


def test_encode_matches_sentencepiece_on_tied_scores_and_random_pieces(model, library):
    rng, pieces = Random(1), list(model.scores)
    texts = [
        f"{affix}{unit * n}{affix}"
        for unit in (" ", "-", "a", "ab")
        for n in range(70)
        for affix in ("", "x")
    ]
    texts += [
        *pieces,
        *(
            "".join(rng.choices(pieces[:4000], k=12)).replace(" ", "")
            for _ in range(1500)
        ),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_split_backtracks_when_longest_piece_is_unreachable_by_merges(model):
    def find_longest_suffix_piece(word: str) -> str:
        return next(
            word[start:] for start in range(len(word)) if word[start:] in model.scores
        )

    words = [
        f" {a}{b}"
        for a in ("re", "th", "on", "st")
        for b in ("ation", "here", "ending", "other")
    ]
    assert all(model.split(word) == model.merged(word) for word in words)
    assert any(
        model.split(word)[-1] != find_longest_suffix_piece(word) for word in words
    )


def test_decode_matches_sentencepiece_on_random_ids(model, library):
    rng = Random(2)
    id_pool = [
        *range(262),
        *[0, 1, 2, library.piece_to_id("▁"), library.piece_to_id("<0x20>")] * 20,
        *range(262, 400),
    ]
    rows = [rng.choices(id_pool, k=rng.randrange(1, 7)) for _ in range(5000)]
    assert model.decode(pa.array(rows, pa.list_(pa.int32()))) == library.decode(rows)


def test_cache_eviction_does_not_change_encoding(path, library, monkeypatch):
    monkeypatch.setattr(piece_model, "REMEMBERED_RESULTS", 3)
    text = "one two three four five " * 3
    assert PieceModel(path).encode(pa.array([text])).to_pylist() == [
        library.encode(text)
    ]


def test_rejects_model_with_normalization(path, monkeypatch):
    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda self, text: original_encode(self, text.strip()),
    )
    with pytest.raises(ValueError, match="without normalisation"):
        PieceModel(path)


def test_edge_case_rows_round_trip_without_truncation(spark, model, library):
    decoded_df = decode_documents(
        encode_documents(documents(spark, make_edge_case_rows()), model), model
    )
    assert to_sorted_tuples(decoded_df) == to_sorted_tuples(
        (doc_id, library.encode(text or "", add_eos=True), text or "")
        for doc_id, text in make_edge_case_rows()
    )


def test_decode_returns_empty_text_for_missing_ids_and_null_for_invalid_ids(
    spark, model
):
    ids_df = make_df(
        spark,
        "doc_id INT, ids ARRAY<BIGINT>",
        enumerate([None, [], [None], [-1], [32_000], [2**40]]),
    )
    assert [
        text for _, text in values(decode_documents(ids_df, model), "doc_id", "text")
    ] == ["", "", *[None] * 4]


def test_round_trip_job_digests_match_sentencepiece(spark, sample_data, library):
    def compute_sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    encoded = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            len(ids),
            compute_sha256(" ".join(map(str, ids))),
            compute_sha256(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert to_sorted_tuples(piece_round_trip(spark, sample_data)) == to_sorted_tuples(
        expected
    )
