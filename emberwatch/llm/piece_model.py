"""SentencePiece BPE tokenizer that encodes one text at a time by backtracking instead of using a merge queue.

A piece sequence is the BPE encoding of its text if and only if re-encoding each adjacent pair from its characters
yields the same two pieces (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). That sequence is unique,
so it can be found by search: take the longest piece compatible with its neighbour, and backtrack at a dead end.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Hashable
from functools import cached_property
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from emberwatch.llm.batches import lengths_to_offsets

# The marker SentencePiece uses for a space within a piece.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
WORD_BREAK = re.compile("(?<=[^ ]) ")
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)
# Characters and whitespace that any non-identity normaliser would change.
NORMALIZATION_PROBE = "  \N{LATIN SMALL LIGATURE FI}\t\N{FULLWIDTH LATIN CAPITAL LETTER A}e\N{COMBINING ACUTE ACCENT}\x01  A "

# Cache limits: these bound worker memory and never affect the results.
REMEMBERED_RESULTS = 2**19
MAX_CACHED_WORD_LENGTH = 48


class BoundedCache(dict):
    """Memoisation cache that stores results for short keys only and is cleared when full."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key: Hashable) -> object:
        result = self.compute(key)
        if len(self) >= REMEMBERED_RESULTS:
            self.clear()
        if len(key) <= MAX_CACHED_WORD_LENGTH:
            self[key] = result
        return result


class PieceModel:
    """Tokenizer backed by a ``.model`` file. The SentencePiece library loads it but never processes input data.

    The model must use BPE with byte fallback, add a dummy prefix space and apply no other normalisation. It is
    rejected if this implementation and the library encode a probe text differently.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self.scores: dict[str, float] = {}
        self.packed_ids: dict[str | int, bytes] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                self.packed_ids[int(piece[1:-1], 16)] = array("i", [piece_id]).tobytes()
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self.scores[piece], self.packed_ids[piece] = (
                    processor.get_score(piece_id),
                    array("i", [piece_id]).tobytes(),
                )
                surfaces.append(piece.encode())
        self.surfaces = pa.array(surfaces, pa.binary())
        self.surface_sizes = np.array([len(surface) for surface in surfaces])
        self.opens_word = np.array(
            [
                processor.id_to_piece(i).startswith(SPACE_MARK)
                for i in range(len(processor))
            ]
        )

        pieces = list(self.scores)
        probe_text = "".join([NORMALIZATION_PROBE, *pieces[:512], *pieces[::64]])
        can_encode_by_word = all(
            byte in self.packed_ids for byte in range(256)
        ) and not any(map(WORD_BREAK.search, pieces))
        if not can_encode_by_word or self.encode(
            pa.array([probe_text])
        ).to_pylist() != [processor.encode(probe_text)]:
            raise ValueError(
                f"{path} is not a merge model with byte fallback and without normalisation."
            )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def encode(
        self, texts: pa.Array, add_bos: bool = False, add_eos: bool = False
    ) -> pa.ListArray:
        """Encode each text to token ids. Texts must be non-null."""
        bos = array("i", [self.begin_id] * add_bos).tobytes()
        eos = array("i", [self.end_id] * add_eos).tobytes()
        encode_word = self._known_words.__getitem__
        rows = [
            bos + b"".join(map(encode_word, _split_words(text))) + eos
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(rows), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(row) // ids.itemsize for row in rows]), ids
        )

    def decode(self, rows: pa.ListArray) -> list[str | None]:
        """Decode each row of ids to text, or to None if any of its ids is null or out of vocabulary."""
        ids = rows.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(rows.value_lengths().to_numpy())
        surfaces = self.surfaces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
        )
        row_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces), b""
        ).to_pylist()
        return [
            None if content is None else self._as_text(content, ids[start:end])
            for content, (start, end) in zip(row_bytes, pairwise(offsets))
        ]

    def split(self, word: str) -> list[str]:
        """Split a word into pieces, searching right to left. Each out-of-vocabulary character is its own piece."""
        # The automaton yields matches with the same end index longest first.
        longest_by_end = dict(reversed(list(self._automaton.iter(word))))
        is_valid_pair = self._known_pairs
        longest_suffix = self._shorter
        dead_end_bitset = bytearray(len(word) // 8 + 1)
        stack, end = [""], len(word)
        piece = longest_by_end.get(end - 1) or word[-1]
        while True:
            start = end - len(piece)
            if (
                not dead_end_bitset[start >> 3] >> (start & 7) & 1
                and is_valid_pair[piece, stack[-1]]
            ):
                stack.append(piece)
                if not start:
                    return stack[:0:-1]
                end = start
                piece = longest_by_end.get(start - 1) or word[start - 1]
                continue
            while len(piece) == 1:
                dead_end_bitset[end >> 3] |= 1 << (end & 7)
                piece = stack.pop()
                end += len(piece)
            piece = longest_suffix[piece]

    def merged(self, text: str) -> list[str]:
        """Apply standard BPE: repeatedly merge the highest-scoring adjacent pair, taking the leftmost on ties."""
        parts = list(text)
        while scores := [
            self.scores.get(left + right, -inf) for left, right in pairwise(parts)
        ]:
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -inf:
                break
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        return parts

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self.scores:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Map each piece to its longest proper suffix in the vocabulary, falling back to its last character."""
        return {
            piece: next(
                (
                    piece[start:]
                    for start in range(1, len(piece))
                    if piece[start:] in self.scores
                ),
                piece[-1],
            )
            for piece in self.scores
        }

    @cached_property
    def _known_pairs(self) -> BoundedCache:
        return BoundedCache(
            lambda pair: self.merged("".join(pair))
            == [piece for piece in pair if piece]
        )

    @cached_property
    def _known_words(self) -> BoundedCache:
        ids = self.packed_ids

        def encode_as_bytes(character: str) -> bytes:
            return b"".join(ids[byte] for byte in character.encode())

        return BoundedCache(
            lambda word: b"".join(
                [
                    ids.get(piece) or encode_as_bytes(piece)
                    for piece in self.split(" " + word)
                ]
            )
        )

    def _as_text(self, content: bytes, ids: np.ndarray) -> str:
        """Decode bytes and strip the dummy prefix space. Multi-byte characters cannot span a BOS/EOS token."""
        sizes = self.surface_sizes[ids]
        boundaries = [0, *np.cumsum(sizes)[sizes == 0].tolist(), len(content)]
        text = "".join(
            _decode_utf8(content[start:end]) for start, end in pairwise(boundaries)
        )
        return text[1:] if text and self.opens_word[ids[(sizes > 0).argmax()]] else text


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )


def _split_words(text: str) -> list[str]:
    """Pre-tokenize text at word boundaries that no piece can span, dropping one space at each boundary."""
    text = text.replace(SPACE_MARK, " ")
    if text.startswith(" ") or "  " in text:
        return WORD_BREAK.split(text)
    return text.split(" ") if text else []
