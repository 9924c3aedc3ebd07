"""Compute exact token counts with a compiled tokenizer, without producing the tokens.

A text's word stream is split into fixed-size chunks, even mid-word or mid-character. Each chunk becomes a state map
from every possible entry state of the transducer to its exit state and the number of tokens emitted.
Map composition is associative, so a prefix scan of logarithmic depth gives the total count. Only maps are shuffled.

A state is a pending suffix of the stream before the chunk, so a map identifies it by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.llm.batches import Columns, map_slices, ranges, share
from emberwatch.llm.corpus import DOC_ID, TEXT, materialize
from emberwatch.llm.transducer import END, LockstepRunner, Transducer, compile_tokenizer

CHUNKS_SCHEMA = """row BIGINT, doc_id BIGINT, n_bytes BIGINT, chunk INT, n_chunks INT,
    map ARRAY<STRUCT<state INT, tokens BIGINT>>"""


def count_tokens(
    docs: DataFrame, tokenizer_json: str, chunk_bytes: int = 8192
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including rows with null or duplicate ids.

    ``tokenizer_json`` is the content of a tokenizer file. No tokens are added or truncated, and a special token in a
    text counts as one. A null text is treated as empty. ``chunk_bytes`` never affects the counts, regardless of text
    length. Empty input returns no rows.
    """
    splitter, transducer = compile_tokenizer(tokenizer_json)
    tokenizer_broadcast = share(
        docs.sparkSession, (splitter, LockstepRunner(transducer))
    )

    def build_state_maps(batch: pa.RecordBatch) -> Iterator[Columns]:
        word_splitter, runner = tokenizer_broadcast.value
        chunks_by_text = [
            list(
                _split_into_chunks(
                    word_splitter.stream(text), runner.transducer, chunk_bytes
                )
            )
            for text in batch["text"].tolist()
        ]
        n_chunks = np.array(list(map(len, chunks_by_text)))
        row_indices, chunk_indices = ranges(np.zeros_like(n_chunks), n_chunks)
        boundary_maps, whole_words = zip(*chain.from_iterable(chunks_by_text))
        interior_counts = runner.count(whole_words).tolist()
        yield {
            "row": batch["row"].take(row_indices),
            "doc_id": batch["doc_id"].take(row_indices),
            "n_bytes": pc.binary_length(batch["text"]).take(row_indices),
            "chunk": chunk_indices,
            "n_chunks": n_chunks[row_indices],
            "map": [
                [(state, tokens + n_interior) for state, tokens in transitions]
                for transitions, n_interior in zip(boundary_maps, interior_counts)
            ],
        }

    # Materialize the maps so that the generated row ids stay stable across task retries.
    numbered = docs.selectExpr("monotonically_increasing_id() AS row", DOC_ID, TEXT)
    chunks = materialize(map_slices(numbered, build_state_maps, CHUNKS_SCHEMA))
    scanned = chunks.filter("n_chunks = 1").union(
        _prefix_scan(chunks.filter("n_chunks > 1"))
    )
    return scanned.filter("chunk = n_chunks - 1").selectExpr(
        "doc_id", "n_bytes", "map[0].tokens AS n_tokens"
    )


def _split_into_chunks(
    stream: bytes, transducer: Transducer, chunk_bytes: int
) -> Iterator[tuple[list[tuple[int, int]], bytes]]:
    """Yield each chunk's state map for the partial words at its boundaries, and the whole words between them.

    Whole words only add to the counts. States are rarely longer than a token; if one is, the next chunk's lookback
    grows to match.
    """
    lookback = 0
    for start in range(0, max(len(stream), 1), chunk_bytes):
        pending = stream[max(start - lookback, 0) : start].rpartition(END)[2]
        states = [
            pending[len(pending) - length :] for length in range(len(pending) + 1)
        ]
        chunk = stream[start : start + chunk_bytes]
        words_start, words_end = chunk.find(END) + 1, chunk.rfind(END) + 1
        transitions = [
            (len(state), tokens)
            for state, tokens in transducer.state_map(
                states, chunk[:words_start] + chunk[words_end:]
            )
        ]
        yield transitions, chunk[words_start:words_end]
        lookback = max(transducer.longest_token, *(length for length, _ in transitions))


def _prefix_scan(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's map with the cumulative map of its text, using an inclusive scan (Hillis and Steele, 1986).

    Every step composes each map with the one that ends where it begins, doubling the number of chunks it covers.
    """
    max_chunks = chunks.selectExpr("coalesce(max(n_chunks), 1)").first()[0]
    composed = """transform(earlier,
        exit -> struct(map[exit.state].state AS state, exit.tokens + map[exit.state].tokens AS tokens))"""
    for step in range((max_chunks - 1).bit_length()):
        previous_map = expr(
            f"lag(map, {2**step}) OVER (PARTITION BY row ORDER BY chunk)"
        )
        chunks = chunks.withColumn("earlier", previous_map).withColumn(
            "map", expr(f"coalesce({composed}, map)")
        )
    return chunks.drop("earlier")
