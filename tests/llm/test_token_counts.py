"""Tests for token counting, using the Hugging Face tokenizers library as the reference."""

from __future__ import annotations

import json
import os
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberwatch.llm.corpus import read_table
from emberwatch.llm.jobs import document_token_counts, read_tokenizer
from emberwatch.llm.token_counts import count_tokens
from emberwatch.llm.transducer import (
    END,
    FAST_PATH_CHARACTERS,
    START_STATE,
    compile_tokenizer,
)
from tests.llm.support import to_sorted_tuples, documents, make_edge_case_rows

EDGE_CASE_TEXTS = [
    "it's they'LL 'tis !'s ''d o'clock",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "12345 ½² x</w> </w>",
    "ΟΔΟΣ İ ǅ e\N{COMBINING ACUTE ACCENT} \N{ANGSTROM SIGN} 한국어 \x1c\x85\xa0\N{ZWSP}\N{BOM}",
    "a" * 700 + "!" * 500 + "internationalisation" * 40 + "😀" * 90,
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def compiled():
    return compile_tokenizer(read_tokenizer())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(
            st.text(),
            st.text(FAST_PATH_CHARACTERS),
            st.text("aeinrst' "),
            st.sampled_from(EDGE_CASE_TEXTS[:4]),
        )
    )
)
def test_transducer_count_matches_library_on_arbitrary_text(
    compiled, library_count, fragments
):
    (splitter, transducer), text = compiled, "".join(fragments)
    assert transducer.run(START_STATE, splitter.stream(text)) == (
        START_STATE,
        library_count(text),
    )


def test_transducer_count_matches_library_on_concatenated_tokens(
    compiled, library_count
):
    (splitter, transducer), rng = compiled, Random(13)
    tokens = [
        token.removesuffix("</w>")
        for token in json.loads(read_tokenizer())["model"]["vocab"]
    ]
    alphabetic_tokens = [
        token for token in tokens if token.isascii() and token.isalpha()
    ]
    for word in (
        "".join(rng.choices(alphabetic_tokens, k=rng.randint(1, 5)))
        for _ in range(5000)
    ):
        assert transducer.run(START_STATE, splitter.stream(word))[1] == library_count(
            word
        ), word


def test_transducer_emits_tokens_mid_word_to_bound_state_size(compiled):
    _, transducer = compiled
    state, n_emitted = transducer.run(START_STATE, b"thequickbrownfox" * 500)
    assert len(state) < 32 and n_emitted > 1000 and transducer.run(state, END)[1] < 6


@pytest.mark.parametrize(
    ("chunk_bytes", "rows"),
    [
        (1, enumerate(EDGE_CASE_TEXTS)),
        (7, enumerate(EDGE_CASE_TEXTS)),
        (8192, make_edge_case_rows()),
    ],
)
def test_token_counts_are_independent_of_chunk_boundaries(
    spark, library_count, chunk_bytes, rows
):
    rows = list(rows)
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        count_tokens(documents(spark, rows), read_tokenizer(), chunk_bytes)
    ) == to_sorted_tuples(expected)


def test_token_count_job_matches_library_on_sample_data(
    spark, sample_data, library_count
):
    rows = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, len(text.encode()), count := library_count(text), count > 2048)
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        document_token_counts(spark, sample_data)
    ) == to_sorted_tuples(expected)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="can be compiled"):
        compile_tokenizer(
            read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
        )
