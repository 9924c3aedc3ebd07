"""Repair conversations so that user and assistant alternate after an optional system turn, ending with the assistant.

Spark sorts the turns and detects faults; Python only aligns a pattern of one character per turn. A short conversation
is a single segment and needs one shuffle. A long one is range-sorted and split into segments that are aligned in
parallel, and only a small summary of each segment is aggregated to select the minimum-cost chain of alignments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from emberwatch.functions.text import quote
from emberwatch.llm.corpus import materialize
from emberwatch.llm.turn_alignment import (
    UNUSABLE,
    EditCosts,
    find_best_alignment,
    find_min_cost_chain,
    find_segment_alignments,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.numbering import with_sort_position
from emberwatch.workspace import release, stage

FAULTS = ("blank", "duplicate", "truncated")
WHITESPACE_LITERAL = quote(" \t\n\x0b\x0c\r")
ALIGNMENTS_TYPE = """ARRAY<STRUCT<cost BIGINT, audit STRING, entry STRING, exit STRING,
    written ARRAY<STRUCT<edit STRING, place INT, role STRING>>>>"""

# Tuning parameters: they affect the execution plan but never the results.
MAX_WHOLE_TURNS = 96
SEGMENT_TURNS = 32
PATTERN_CACHE_SIZE = 2**13


@dataclass(frozen=True)
class Repairs:
    """Repaired conversations, stored as ``segments`` of bounded length.

    Each row has ``conv_id``, the ``segment`` number, an ``is_whole`` flag for unsplit conversations, the segment's
    partial counts and audit string, and its ``repaired`` turns.
    """

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return repaired turns: ``conv_id``, 0-based ``turn``, ``role``, ``text``, ``edit``, nullable ``old_turn``."""
        preceding_window = "OVER (PARTITION BY conv_id ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        split_df = self.segments.where("NOT is_whole").selectExpr(
            "*", "struct(conv_id) AS chat"
        )
        offsets = split_df.selectExpr(
            "chat",
            "segment",
            f"coalesce(sum(size(repaired)) {preceding_window}, 0) AS first",
        )
        unsplit_df = self.segments.where("is_whole").selectExpr(
            "conv_id", "0L AS first", "repaired"
        )
        return (
            unsplit_df.union(
                split_df.join(offsets, ["chat", "segment"]).select(unsplit_df.columns)
            )
            .selectExpr("*", "posexplode(repaired) AS (place, new)")
            .selectExpr("conv_id", "first + place AS turn", "new.*")
        )

    def audits(self) -> DataFrame:
        """Return each conversation's fault counts, with the ``cost`` and ``audit`` of its repair.

        ``gaps`` counts missing turn numbers between the first and last turn. ``blank``, ``duplicate`` and
        ``truncated`` count turns with that fault. ``illegal`` counts invalid role transitions between adjacent turns.
        """
        segment_window = "OVER (PARTITION BY conv_id ORDER BY segment)"
        initials = (
            f"concat(coalesce(lag(right(initials, 1)) {segment_window}, ''), initials)"
        )
        # A turn number shared by two segments is counted only in the first.
        n_distinct_turns = (
            f"n_numbers - int((lag(last_turn) {segment_window} = first_turn) IS TRUE)"
        )
        turn_span = "CAST(max(last_turn) AS DECIMAL(20)) - min(first_turn) + 1"
        return (
            self.segments.withColumns(
                {"initials": expr(initials), "n_numbers": expr(n_distinct_turns)}
            )
            .groupBy("conv_id")
            .agg(
                expr(
                    f"try_cast(coalesce({turn_span} - sum(n_numbers), 0) AS BIGINT) AS gaps"
                ),
                *(expr(f"sum({fault}) AS {fault}") for fault in FAULTS),
                expr(
                    "sum(length(initials) - 1 - regexp_count(initials, 's(?=u)|u(?=a)|a(?=u)')) AS illegal"
                ),
                expr("sum(cost) AS cost"),
                expr(
                    "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') AS audit"
                ),
            )
        )


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts()
) -> Repairs:
    """Compute each conversation's minimum-cost repair from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are sorted by number (nulls first), then by role and text. Only the first matching fault is reported per
    turn: blank (null or all whitespace), duplicate (same role and text as an earlier turn), or truncated (does not end
    in ``.``, ``!`` or ``?``). Blank and duplicate turns, including duplicate rows, are always deleted. Inserted turns
    have empty text. Ties on cost are broken by the smallest audit string.

    Roles are identified by their first letter, and a null role is treated as empty. Rows with a null ``conv_id`` form
    one conversation. Texts and conversations can be any length. Empty input produces empty results.
    """
    turns = conversations.selectExpr(
        "struct(conv_id) AS chat",
        "bigint(turn) AS turn",
        *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
    )
    long_chats = LookupTable(
        stage(
            turns.groupBy("chat")
            .count()
            .where(f"count > {MAX_WHOLE_TURNS}")
            .select("chat")
        )
    )
    if long_chats.is_empty:
        aligned = _align_short_conversations(turns, costs)
        intermediates = []
    else:
        short_chat_turns = long_chats.join_to(
            turns, ["chat"], "left_anti", spread_by=["turn", "text"]
        )
        long_chat_turns = long_chats.join_to(
            turns, ["chat"], "left_semi", spread_by=["turn", "text"]
        )
        intermediates = [_align_segments(long_chat_turns, costs)]
        aligned = _align_short_conversations(short_chat_turns, costs).unionByName(
            _select_segment_alignments(intermediates[0])
        )

    source_turn = "get(turns, new.place)"
    repaired_turn = f"""struct(coalesce(new.role, {source_turn}.role) AS role, coalesce({source_turn}.text, '') AS text,
        new.edit AS edit, {source_turn}.turn AS old_turn)"""
    segments = materialize(
        aligned.selectExpr(
            "chat.conv_id",
            "segment",
            "is_whole",
            "array_min(turns.turn) AS first_turn",
            "array_max(turns.turn) AS last_turn",
            "size(array_distinct(array_compact(turns.turn))) AS n_numbers",
            "array_join(transform(turns.role, role -> rpad(role, 1)), '') AS initials",
            *(
                f"size(filter(faults, fault -> fault = '{name}')) AS {name}"
                for name in FAULTS
            ),
            "alignment.cost",
            "alignment.audit",
            f"transform(alignment.written, new -> {repaired_turn}) AS repaired",
        )
    )
    release(long_chats.table, *intermediates)
    return Repairs(segments)


def _align_short_conversations(turns: DataFrame, costs: EditCosts) -> DataFrame:
    is_duplicate = "exists(slice(turns, 1, place), other -> other.text = one.text AND other.role = one.role)"
    grouped = turns.groupBy("chat").agg(
        expr("sort_array(collect_list(struct(turn, role, text))) AS turns")
    )
    align_udf = _make_alignment_udf(
        lambda pattern, _: [find_best_alignment(pattern, costs)]
    )
    return _with_pattern(grouped, is_duplicate).select(
        *map(expr, ["chat", "0L AS segment", "true AS is_whole", "turns", "faults"]),
        align_udf("pattern", expr("true"))[0].alias("alignment"),
    )


def _align_segments(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Split long conversations into segments and add ``options``: one alignment per entry and exit state pair."""
    positioned = with_sort_position(turns, turns.columns).selectExpr(
        "*", "unhex(sha2(text, 256)) AS digest"
    )
    dedup_key = ["chat", "role", "digest"]
    duplicates = stage(
        positioned.groupBy(dedup_key)
        .agg(expr("min(_place) AS first"), expr("count(*) AS n"))
        .where("n > 1")
        .drop("n")
    )
    grouped = (
        LookupTable(duplicates)
        .join_to(positioned, dedup_key, "left", spread_by=["_place"])
        .groupBy("chat", expr(f"_place DIV {SEGMENT_TURNS} AS segment"))
        .agg(
            expr(
                "sort_array(collect_list(struct(_place, struct(turn, role, text) AS one, first))) AS rows"
            )
        )
        .selectExpr("*", "rows.one AS turns")
    )
    last_segments = positioned.groupBy("chat").agg(
        expr(f"max(_place) DIV {SEGMENT_TURNS} AS segment"), expr("true AS is_last")
    )
    segments = _with_pattern(
        grouped.join(last_segments, ["chat", "segment"], "left"),
        "rows[place]._place > rows[place].first",
    )
    align_udf = _make_alignment_udf(
        lambda pattern, is_last: find_segment_alignments(pattern, costs, bool(is_last))
    )
    options = align_udf("pattern", "is_last").alias("options")
    aligned = materialize(
        segments.select("chat", "segment", "turns", "faults", options)
    )
    release(duplicates)
    return aligned


def _select_segment_alignments(segments: DataFrame) -> DataFrame:
    """Select the ``alignment`` for each segment that minimizes its conversation's total repair cost."""

    @arrow_udf("ARRAY<INT>")
    def select_options(chains: pa.Array) -> pa.Array:
        choices = (
            find_min_cost_chain(
                [[tuple(option.values()) for option in step] for step in chain.as_py()]
            )
            for chain in chains
        )
        return pa.array(choices, pa.list_(pa.int32()))

    transitions = "transform(options, one -> struct(one.entry AS entry, one.exit AS exit, one.cost AS cost)) AS links"
    choices = (
        segments.groupBy("chat")
        .agg(expr(f"sort_array(collect_list(struct(segment, {transitions}))) AS steps"))
        .select("chat", "steps.segment", select_options("steps.links").alias("choice"))
        .selectExpr("chat", "inline(arrays_zip(segment, choice))")
    )
    return segments.join(choices.hint("merge"), ["chat", "segment"]).selectExpr(
        "chat",
        "segment",
        "false AS is_whole",
        "turns",
        "faults",
        "options[choice] AS alignment",
    )


def _with_pattern(segments: DataFrame, is_duplicate: str) -> DataFrame:
    """Add ``faults`` and ``pattern`` columns derived from ``turns``.

    ``is_duplicate`` is a SQL predicate that can reference the current turn as ``one`` and its index as ``place``.
    """
    trimmed = f"rtrim({WHITESPACE_LITERAL}, one.text)"
    has_end_punctuation = " OR ".join(
        f"endswith({trimmed}, '{mark}')" for mark in ".?!"
    )
    fault = f"""CASE WHEN {trimmed} = '' THEN 'blank' WHEN {is_duplicate} THEN 'duplicate'
                     WHEN NOT ({has_end_punctuation}) THEN 'truncated' END"""
    role_initial = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    pattern_char = f"IF(fault IS NULL, {role_initial}, IF(fault = 'truncated', upper({role_initial}), '{UNUSABLE}'))"
    # Exploding a single-element array stops the optimizer from inlining and recomputing the faults at each reference.
    with_faults = segments.selectExpr(
        "*", f"explode(array(transform(turns, (one, place) -> {fault}))) AS faults"
    )
    return with_faults.selectExpr(
        "*",
        f"array_join(zip_with(turns.role, faults, (role, fault) -> {pattern_char}), '') AS pattern",
    )


def _make_alignment_udf(align_fn: Callable[[str, bool], list]) -> Callable[..., Column]:
    """Wrap ``align_fn`` in an Arrow UDF. Results are cached per task, since most conversations share a few patterns."""
    arrow_type = to_arrow_type(DataType.fromDDL(ALIGNMENTS_TYPE))

    @arrow_udf(ALIGNMENTS_TYPE)
    def align_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(PATTERN_CACHE_SIZE)
        def align_pattern(pattern: str, is_last: bool) -> list[tuple]:
            return [
                (a.cost, a.audit, a.entry, a.exit, a.written())
                for a in align_fn(pattern, is_last)
            ]

        for patterns, is_last_flags in batches:
            yield pa.array(
                map(align_pattern, patterns.to_pylist(), is_last_flags.to_pylist()),
                arrow_type,
            )

    return align_batches
