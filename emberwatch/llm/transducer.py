"""A BPE tokenizer with an end-of-word suffix, compiled into a deterministic transducer that counts tokens.

The input is a byte stream in which every word is terminated by ``END``. A state holds the pending bytes of the current
word, whose tokens can still change. Each transition consumes one byte and emits the number of tokens it finalizes.

Finalization relies on one property of byte-pair encoding: the two sides of any token boundary are encoded just as
they would be in isolation. The token covering the latest byte must start at a position from which the remaining
bytes form a token prefix. Regardless of later input, the word's encoding therefore starts with the encoding of the
bytes before one of those positions, so the common prefix of these encodings is final.

The full transition table is far too large to store, so transitions are compiled lazily and cached.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import pairwise, repeat
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer

from emberwatch.llm.batches import lengths_to_offsets
from emberwatch.llm.words import GOLDEN_RATIO_64

END = b" "
START_STATE = b""
# Placeholder for special tokens: this byte never occurs in UTF-8 and counts as one token as a standalone word.
SPECIAL = b"\xff"
NO_MERGE = 2**31

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = dict(
    enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), start=0x100)
)

# Latin text and common punctuation: already NFC-normalized, and classified the same way in every Unicode version.
FAST_PATH_CHARACTERS = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            *range(0x20, 0x7F),
            *range(0xA1, 0x130),
            *range(0x2010, 0x2028),
        ],
    )
)
FAST_PATH_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class BoundedCache(dict):
    """Memoization cache that computes values on first access and evicts all entries when full."""

    def __init__(self, compute: Callable, limit: int = 40_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: bytes) -> object:
        if len(self) >= self.limit:
            self.clear()
        value = self.compute(key)
        if len(key) <= 128:
            self[key] = value
        return value


class Transducer:
    """Counts the tokens in a word stream using the ``merges`` from a tokenizer file."""

    def __init__(self, merges: list[list[str]], word_suffix: str):
        def symbol_to_bytes(symbol: str) -> bytes:
            return _token_to_bytes(
                symbol.removesuffix(word_suffix)
            ) + END * symbol.endswith(word_suffix)

        ranks = {
            (symbol_to_bytes(left), symbol_to_bytes(right)): rank
            for rank, (left, right) in enumerate(merges)
        }
        tokens = [left + right for left, right in ranks]
        token_starts = {
            token[:length] for token in tokens for length in range(2, len(token) + 1)
        }
        self.longest_token = max(map(len, tokens), default=1)
        # Transitions are keyed by the state concatenated with the input byte.
        self.transitions = BoundedCache(
            partial(
                _transition,
                token_starts,
                BoundedCache(partial(_bpe_token_lengths, ranks)),
            )
        )

    def run(self, state: bytes, stream: bytes) -> tuple[bytes, int]:
        """Consume ``stream`` and return the resulting state and the number of tokens emitted."""
        transitions, total = self.transitions, 0
        for pos in range(len(stream)):
            state, emitted = transitions[state + stream[pos : pos + 1]]
            total += emitted
        return state, total

    def state_map(self, states: list[bytes], stream: bytes) -> list[tuple[bytes, int]]:
        """Return the result of ``run`` for each start state, sharing work between runs that converge."""
        runs = [(state, 0) for state in states]
        for pos in range(0, len(stream), 2 * self.longest_token):
            chunk = stream[pos : pos + 2 * self.longest_token]
            results = {
                state: self.run(state, chunk) for state in {state for state, _ in runs}
            }
            runs = [
                (results[state][0], total + results[state][1]) for state, total in runs
            ]
        return runs


class LockstepRunner:
    """Vectorizes a transducer across words, one byte per word per step, since every word starts in ``START_STATE``.

    States are assigned ids when first seen. A hash table keyed by (state, byte) caches recent transitions, each
    packed into one integer: 32 bits for the key, 24 for the next state and 8 for the emitted token count.
    """

    TABLE_BITS, MAX_STATES, MAX_WORD_BYTES, WORDS_AT_ONCE = 21, 2**19, 64, 2**16

    def __init__(self, transducer: Transducer):
        self.transducer = transducer
        self.states: list[bytes] = []

    def count(self, streams: list[bytes]) -> np.ndarray:
        """Return the token count of each stream. Streams must contain only complete words."""
        data = np.frombuffer(b"".join(streams), np.uint8)
        bounds = np.append(0, np.flatnonzero(data == ord(END)) + 1)
        batches = (
            bounds[start : start + self.WORDS_AT_ONCE + 1]
            for start in range(0, len(bounds), self.WORDS_AT_ONCE)
        )
        token_offsets = lengths_to_offsets(
            np.concatenate(
                [
                    self._count_words(data, batch[:-1], np.diff(batch))
                    for batch in batches
                ]
            )
        )
        return np.diff(
            token_offsets[
                np.searchsorted(bounds, lengths_to_offsets(list(map(len, streams))))
            ]
        )

    def _count_words(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        if not 0 < len(self.states) <= self.MAX_STATES:
            self.states, self.numbers, self.table = (
                [START_STATE],
                {START_STATE: 0},
                np.full(2**self.TABLE_BITS, -1),
            )
        counts = np.zeros(len(starts), np.int64)
        is_long = lengths > self.MAX_WORD_BYTES
        for i in np.flatnonzero(is_long):
            _, counts[i] = self.transducer.run(
                START_STATE, data[starts[i] :][: lengths[i]].tobytes()
            )

        # Sort by descending length so that the active words are always a prefix of the arrays.
        steps = np.where(is_long, 0, lengths).astype(np.int8)
        order = np.argsort(-steps, kind="stable")
        sorted_starts = starts[order]
        state_bits = np.zeros_like(counts)
        emitted = np.zeros_like(counts)
        for step, n_active in enumerate(
            len(steps) - np.cumsum(np.bincount(steps))[:-1]
        ):
            transitions = self._transitions(
                state_bits[:n_active] | data[step:].take(sorted_starts[:n_active])
            )
            state_bits = transitions & 0xFFFFFF00
            emitted[:n_active] += transitions & 0xFF
        counts[order] += emitted
        return counts

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self.TABLE_BITS)
        ).view(np.int64)
        entries = self.table.take(slots)
        if len(misses := np.flatnonzero(entries >> 32 != keys)):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            entries[misses] = self.table[slots[misses]] = np.array(
                list(map(self._packed, unique_keys.tolist()))
            )[inverse]
        return entries

    def _packed(self, key: int) -> int:
        state, emitted = self.transducer.transitions[
            self.states[key >> 8] + (key & 0xFF).to_bytes()
        ]
        if (state_id := self.numbers.setdefault(state, len(self.states))) == len(
            self.states
        ):
            self.states.append(state)
        return key << 32 | state_id << 8 | emitted


class WordSplitter:
    """Pre-tokenizes text into transducer input: normalized UTF-8 words, each terminated by ``END``.

    Chunks with characters outside ``FAST_PATH_CHARACTERS`` fall back to the tokenizer's own normalizer and
    pre-tokenizer, because their Unicode tables do not always match Python's.
    """

    def __init__(self, config: dict):
        base_config = {
            **config,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self.front = Tokenizer.from_str(json.dumps(base_config))
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.all_plain = re.compile(f"[{re.escape(FAST_PATH_CHARACTERS)}]*+")
        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for category in "LN":
            category_chars = "".join(
                char
                for char in FAST_PATH_CHARACTERS
                if unicodedata.category(char)[0] == category
            )
            pattern = pattern.replace(rf"\p{{{category}}}", category_chars)
        self.plain_word = re.compile(pattern)

    def stream(self, text: str) -> bytes:
        return (SPECIAL + END).join(map(self._ordinary, self.special.split(text)))

    def _ordinary(self, text: str) -> bytes:
        if self.all_plain.fullmatch(text):
            return " ".join([*self.plain_word.findall(text.lower()), ""]).encode()
        chunks = re.findall(r"(?:[^ ]++ *+){1,32}", text)
        if len(chunks) > 1:
            return b"".join(map(self._ordinary, chunks))
        words = self.front.pre_tokenizer.pre_tokenize_str(
            self.front.normalizer.normalize_str(text)
        )
        return _token_to_bytes("".join(f"{word} " for word, _ in words))


def compile_tokenizer(tokenizer_json: str) -> tuple[WordSplitter, Transducer]:
    """Compile the JSON config of a lowercasing, byte-level BPE tokenizer with an end-of-word suffix."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    is_supported = (
        model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == FAST_PATH_NORMALIZERS
        and [
            (step["type"], step.get("invert"), step.get("use_regex")) for step in steps
        ]
        == [("Split", True, None), ("ByteLevel", None, False)]
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only lower-casing byte-level BPE tokenizers with a word-end suffix can be compiled."
        )
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return WordSplitter(config), Transducer(merges, model["end_of_word_suffix"])


def _transition(
    token_starts: set[bytes], encodings: BoundedCache, pending: bytes
) -> tuple[bytes, int]:
    """Return the next state and the number of finalized tokens. ``pending`` includes the latest input byte."""
    if pending.endswith(END):
        return START_STATE, len(encodings.compute(pending)) if pending != END else 0
    if len(pending) == 1 or pending in token_starts:
        return pending, 0
    last = len(pending) - 1
    prefixes = [
        pending[:pos] for pos in range(1, last) if pending[pos:] in token_starts
    ]
    finalized_lengths = commonprefix(
        [encodings[prefix] for prefix in (*prefixes, pending[:last])]
    )
    return pending[sum(finalized_lengths) :], len(finalized_lengths)


def _bpe_token_lengths(
    ranks: dict[tuple[bytes, bytes], int], word: bytes
) -> tuple[int, ...]:
    """Return the token lengths after applying all BPE merges, lowest rank first and leftmost on ties."""
    symbols = [word[pos : pos + 1] for pos in range(len(word))]
    if symbols[-1] == END:
        symbols[-2:] = [word[-2:]]
    while pair_ranks := list(map(ranks.get, pairwise(symbols), repeat(NO_MERGE))):
        if (best_rank := min(pair_ranks)) == NO_MERGE:
            break
        pos = pair_ranks.index(best_rank)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return tuple(map(len, symbols))


def _token_to_bytes(token: str) -> bytes:
    return token.translate(NON_PRINTABLE_BYTES).encode("latin-1")
