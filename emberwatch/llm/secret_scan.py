"""Detect and redact credentials in text.

Three fixed patterns match key assignments, access key ids and long hex strings. Looser contexts, such as "the password
is ..." or a URL's userinfo, mostly contain ordinary words and placeholders, so a value there counts as a secret only if
it would be hard to guess. The scoring dictionary is learned from the corpus, so it covers the corpus's languages. It
remains a DataFrame of any size, and each text is joined only to the words that its candidate values could contain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from emberwatch.llm.batches import Columns, map_slices, share
from emberwatch.llm.corpus import TEXT, materialize, pack_row, replace_text
from emberwatch.llm.guess_cost import (
    MIN_PATTERN_LENGTH,
    GuessDictionary,
    find_min_cost_segmentation,
    spelling_variants,
)
from emberwatch.operators.bloom import BloomFilter
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.numbering import number_rows
from emberwatch.workspace import release, stage

SPANS_TYPE = """ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, log10_guesses DOUBLE, patterns ARRAY<STRING>,
    match_start BIGINT>>"""
SECRET_KINDS = ("assign", "access", "hex", "credential")

# Maps each kind to a regex whose group captures the secret, and the secret's minimum length.
FIXED_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
CREDENTIAL_NAMES = "pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key"
QUOTED_OR_BARE = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"']++))"""
CONTEXT_PATTERNS = (
    rf"""(?i:{CREDENTIAL_NAMES})(?i:[_-]key)?["']?[ \t]*+(?::=|=>|[:=])[ \t]*+{QUOTED_OR_BARE}""",
    rf"(?i:pass(?:word|phrase|code) (?:is|was)):? ++{QUOTED_OR_BARE}",
    rf"--(?i:{CREDENTIAL_NAMES}) ++(?!-){QUOTED_OR_BARE}",
    r"://[^\s/:@]*+:([^\s/@]++)@",
    r"(?i:authorization: *+(?:bearer|basic)) ++([\w.~+/=-]++)",
)
# Any text with a match contains one of these, so a linear-time search can filter texts before they reach Python.
PREFILTER_PATTERN = (
    f"(?i:{CREDENTIAL_NAMES}|authorization:)|AKIA|[0-9a-f]{{24}}|://[^ /@]*@"
)
# Matches placeholders such as $NAME, ${NAME}, {{name}}, <password> and [REDACTED].
PLACEHOLDER = re.compile(r"\$[A-Z_]+|\$?\{.*\}|<.*>|\[.*\]")

# Common passwords, followed by words that appear as placeholders or in prose about passwords.
COMMON_WORDS = """password 123456 qwerty admin letmein welcome abc123 iloveyou monkey dragon login master secret
    football baseball sunshine princess shadow superman trustno1 hello freedom whatever summer winter root guest
    changeme example your here the none null true false test default string redacted hidden required optional
    incorrect invalid wrong missing empty expired unknown token key""".split()
COMMON_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, start=1)}

# Candidate values are joined to dictionary words on a prefix of this length. Neither size affects results.
WORD_PREFIX_LENGTH = 8
PREFIX_BATCH_SIZE = 2**16


def learn_dictionary(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Return ``word`` and ``rank`` for the words in ``docs``, ranked by document frequency after ``COMMON_WORDS``.

    A word, however long, is included if it occurs as a standalone token in at least ``min_documents`` documents, so a
    secret cannot lower its own score. Ties are broken alphabetically. Duplicate rows count each time, and null texts
    and empty input contribute nothing.
    """
    counts = materialize(
        docs.selectExpr(TEXT)
        .selectExpr(r"explode(array_distinct(split(lower(text), '\\s'))) AS word")
        .where(rf"word RLIKE '^\\p{{L}}{{{MIN_PATTERN_LENGTH},}}+\\z'")
        .groupBy("word")
        .agg(expr("-count(*) AS rarity"))
        .where(f"-rarity >= {min_documents} AND word NOT IN {tuple(COMMON_WORDS)}")
    )
    ranked = stage(
        number_rows(
            counts, ["rarity", "word"], "rank", first=len(COMMON_WORDS) + 1
        ).select("word", "rank")
    )
    release(counts)
    return ranked


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets. A value in a loose context counts if it takes at least ``10 ** min_log10_guesses`` guesses.

    A value composed of several segments, such as a word and a year, only needs to reach ``min_log10_composed``.
    """

    word_ranks: Mapping[str, int] = field(default_factory=COMMON_RANKS.copy)
    min_log10_guesses: float = 5.0
    min_log10_composed: float = 3.5

    def spans_in(
        self, text: str, extra_word_ranks: Mapping[str, int] | None = None
    ) -> list[dict]:
        """Return the secret spans in ``text``, sorted by start offset and then in ``SECRET_KINDS`` order."""
        dictionary = GuessDictionary({**(extra_word_ranks or {}), **self.word_ranks})
        spans = [
            _score_span(text, span, dictionary) if span["kind"] == "assign" else span
            for span in _find_fixed_pattern_spans(text)
        ]
        matched_offsets = {(span["start"], span["end"]) for span in spans}
        for offsets in set(_find_context_values(text)) - matched_offsets:
            span = _score_span(text, _make_span("credential", *offsets), dictionary)
            threshold = (
                self.min_log10_composed
                if len(span["patterns"]) > 1
                else self.min_log10_guesses
            )
            if span["log10_guesses"] >= threshold:
                spans.append(span)
        return sorted(
            spans,
            key=lambda span: (
                span["start"],
                SECRET_KINDS.index(span["kind"]),
                span["end"],
            ),
        )


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including rows with null or duplicate ids.

    A span has a ``kind``, and ``start`` and ``end`` (exclusive) offsets in code points. Spans may overlap. Values from
    a credential context also have ``log10_guesses`` and their best-fitting ``patterns``, based on the scanner's words
    and the optional ``dictionary``. Texts and values are never truncated. A null or empty text has no spans, and empty
    input returns no rows.

    ``start`` is the offset of the secret itself, and ``match_start`` the offset of its match. They differ only for an
    ``assign``, whose match begins with the name that the secret is assigned to.
    """
    scanner_broadcast = share(docs.sparkSession, scanner)
    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    @arrow_udf(SPANS_TYPE)
    def find_spans(texts: pa.Array, words: pa.Array) -> pa.Array:
        spans_by_row = {
            row: spans
            for row, _, spans in _scan_texts(scanner_broadcast.value, texts, words)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], arrow_type
        )

    return _with_dictionary_words(docs, expr("doc_id"), dictionary).select(
        "doc_id", find_spans("text", "words").alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    dictionary: DataFrame | None = None,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets with one ``replacement``, keeping all rows and columns.

    The ``n_chars`` column is updated if present. Null texts and texts without secrets are unchanged.
    """
    scanner_broadcast = share(docs.sparkSession, scanner)

    @arrow_udf("string")
    def redact(texts: pa.Array, words: pa.Array) -> pa.Array:
        redacted = {
            row: _replace(text, spans, replacement)
            for row, text, spans in _scan_texts(scanner_broadcast.value, texts, words)
            if spans
        }
        return pa.array([redacted.get(row) for row in range(len(texts))], pa.string())

    return replace_text(
        _with_dictionary_words(docs, pack_row(), dictionary), redact("text", "words")
    )


def _with_dictionary_words(
    docs: DataFrame, passthrough: Column, dictionary: DataFrame | None
) -> DataFrame:
    """Return ``passthrough``, ``text``, and the dictionary ``words`` whose prefixes occur in its candidate values."""
    rows = docs.select(passthrough, expr(TEXT)).selectExpr(
        "*", "xxhash64(text) AS content"
    )
    if dictionary is None:
        return rows.selectExpr(
            "*", "CAST(NULL AS ARRAY<STRUCT<word STRING, rank BIGINT>>) AS words"
        )

    def emit_prefixes(batch: pa.RecordBatch) -> Iterator[Columns]:
        row_prefixes = (
            (row, prefix)
            for row, text in _prefilter_texts(batch["text"])
            for prefix in _extract_word_prefixes(text)
        )
        while chunk := set(islice(row_prefixes, PREFIX_BATCH_SIZE)):
            row_indices, prefixes = zip(*chunk)
            yield {
                "content": batch["content"].take(list(row_indices)),
                "opening": prefixes,
            }

    text_prefixes = map_slices(
        rows.select("content", "text"), emit_prefixes, "content BIGINT, opening STRING"
    )
    words_by_prefix = LookupTable(
        dictionary.selectExpr(
            f"left(word, {WORD_PREFIX_LENGTH}) AS opening", "word", "rank"
        )
    )
    matches = words_by_prefix.join_to(text_prefixes, ["opening"], spread_by=["content"])
    words_by_text = LookupTable(
        materialize(
            matches.groupBy("content").agg(
                expr("collect_set(struct(word, rank)) AS words")
            )
        )
    )
    if words_by_text.is_small:
        return words_by_text.join_to(rows, ["content"], "left", spread_by=rows.columns)
    # Few texts match any dictionary words, so apply a Bloom filter to avoid shuffling the rest.
    flagged = BloomFilter(words_by_text.table.select("content")).mark(
        rows, "may_have_words"
    )
    salt_exprs = [f"string({rows.columns[0]})"]
    joined = words_by_text.join_to(
        flagged.where("may_have_words"), ["content"], "left", spread_by=salt_exprs
    )
    return joined.unionByName(
        flagged.where("NOT may_have_words"), allowMissingColumns=True
    )


def _scan_texts(
    scanner: SecretScanner, texts: pa.Array, words: pa.Array
) -> Iterator[tuple[int, str, list[dict]]]:
    for row, text in _prefilter_texts(texts):
        yield row, text, scanner.spans_in(
            text, {entry["word"]: entry["rank"] for entry in words[row].as_py() or ()}
        )


def _extract_word_prefixes(text: str) -> Iterator[str]:
    """Yield every possible short word, or prefix of a longer one, in the spelling variants of the candidate values."""
    assignments = (
        (span["start"], span["end"])
        for span in _find_fixed_pattern_spans(text)
        if span["kind"] == "assign"
    )
    variants = (
        variant
        for start, end in {*assignments, *_find_context_values(text)}
        for variant in spelling_variants(text[start:end])
    )
    for run in {
        run for variant in variants for run in re.findall(r"[^\W\d_]+", variant)
    }:
        for length in range(MIN_PATTERN_LENGTH, WORD_PREFIX_LENGTH + 1):
            yield from (
                run[start : start + length] for start in range(len(run) - length + 1)
            )


def _find_fixed_pattern_spans(text: str) -> Iterator[dict]:
    for kind, (pattern, min_length) in FIXED_PATTERNS.items():
        matches = (
            match
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        )
        yield from (
            _make_span(kind, *match.span(1)) | {"match_start": match.start()}
            for match in matches
        )


def _score_span(text: str, span: dict, dictionary: GuessDictionary) -> dict:
    # A trailing ! or ? may belong to the value or to its sentence, so it is redacted with a secret but not scored.
    cost, segments = find_min_cost_segmentation(
        text[span["start"] : span["end"]].rstrip("!?"), dictionary
    )
    return {
        **span,
        "log10_guesses": cost,
        "patterns": [segment.kind for segment in segments],
    }


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        yield row, texts[row].as_py()


def _find_context_values(text: str) -> Iterator[tuple[int, int]]:
    for pattern in CONTEXT_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            start = match.start(match.lastindex)
            value = match[match.lastindex]
            # Trailing sentence punctuation is not part of an unquoted value.
            if match.end(match.lastindex) == match.end():
                value = value.rstrip(".,;)")
            if value and not PLACEHOLDER.fullmatch(value):
                yield start, start + len(value)


def _make_span(kind: str, start: int, end: int) -> dict:
    return {"kind": kind, "start": start, "end": end, "match_start": start}


def _replace(text: str, spans: list[dict], replacement: str) -> str:
    parts = [text[: spans[0]["start"]]]
    cursor = spans[0]["end"]
    for span in spans[1:]:
        if span["start"] > cursor:
            parts.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return replacement.join([*parts, text[cursor:]])
