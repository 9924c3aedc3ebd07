"""Encode text to SentencePiece ids and decode it back. Both are narrow transformations with no shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.llm.batches import Columns, map_slices, share
from emberwatch.llm.corpus import DOC_ID, TEXT
from emberwatch.llm.piece_model import PieceModel

ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"


def encode_documents(
    docs: DataFrame, model: PieceModel, add_bos: bool = False, add_eos: bool = True
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, identical to SentencePiece without sampling.

    Null or empty text yields only the requested BOS/EOS tokens. Literals such as ``<s>`` are treated as plain text.
    Ties between merge scores go to the leftmost pair. Runtime is linear in text length, even for very long words.
    Rows with null or duplicate ids are all encoded, and empty input returns an empty DataFrame.
    """
    broadcast_model = share(docs.sparkSession, model)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            "doc_id": batch["doc_id"],
            "ids": broadcast_model.value.encode(batch["text"], add_bos, add_eos),
        }

    return map_slices(docs.selectExpr(DOC_ID, TEXT), encode_batch, ENCODED_SCHEMA)


def decode_documents(encoded_docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row.

    BOS/EOS tokens are dropped, and each invalid UTF-8 byte becomes U+FFFD. An empty or null list decodes to an empty
    string. The text is null if any id is null or out of vocabulary. Encoding and decoding round-trip, except that
    SentencePiece's whitespace marker U+2581 decodes to a space.
    """
    broadcast_model = share(encoded_docs.sparkSession, model)

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            "doc_id": batch["doc_id"],
            "ids": batch["ids"],
            "text": broadcast_model.value.decode(batch["ids"]),
        }

    rows = encoded_docs.selectExpr(
        DOC_ID, "coalesce(try_cast(ids AS ARRAY<INT>), array()) AS ids"
    )
    return map_slices(
        rows, decode_batch, f"{ENCODED_SCHEMA}, text STRING", sized_by="ids"
    )
