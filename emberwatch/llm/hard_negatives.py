"""Mining hard negatives for contrastive training: rows of another label that score a little below a positive.

Both searches ask for the best few rows in a window of scores: positives in the window of all scores, negatives in one
set by their positive. A threshold join finds the rows in the top part of each window, and the threshold is lowered for
the windows that are not yet full, at last to their lower end. So the result is exact.

Anchors are broadcast in blocks of bounded size against the stored vectors. A task hands on only its best few rows
for each window, however many copies of a vector there are, and no step groups rows by label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.llm.batches import lengths_to_offsets, ranges, share
from emberwatch.llm.corpus import materialize
from emberwatch.llm.norm_index import NormIndex, as_matrix
from emberwatch.workspace import release, stage

MAX_SCORE = 2**63 - 1
# A window is known by its anchor and the row that sets it, which for the positives is the anchor itself.
WINDOW_KEY = ["anchor_id", "set_by"]
HITS_SCHEMA = "anchor_id BIGINT, set_by BIGINT, vec_id BIGINT, score BIGINT"
NORM = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"

# These shape the plan and never change a result: the thresholds tried, as shares of a window's top, and two sizes.
POSITIVE_STEPS = (0.3,)
NEGATIVE_STEPS = (0.9, 0.75)
ROW_BATCH_SIZE = 1024
UNSORTED_HITS = 2**18


@dataclass(frozen=True)
class MiningConfig:
    """A negative has from ``min_percent`` to ``max_percent`` of its positive's score.

    Components are scored as ``floor(scale * x)``. About ``block_bytes`` of anchors are searched for in one pass.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    block_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        sizes = self.n_positives, self.n_negatives, self.scale, self.block_bytes
        if min(sizes) < 1 or not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError(
                f"Counts and sizes start at 1, and the percentages rise within 0 to 100: {self}"
            )


def mine_hard_negatives(
    embeddings: DataFrame, anchors: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Training triples for the ``vec_id`` values in ``anchors``, from ``embeddings`` (vec_id, embedding, label).

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.
    Scores are whole-number inner products with the anchor; higher ones come first and ties go to the smaller id. The
    positives are the best other rows of the anchor's label. One that scores below zero has no negatives.

    Rows with a null id, label or vector, or with a component that is null, not finite or beyond 64 bits once scaled,
    take no part. Nor do pairs whose score exceeds 64 bits. Shorter vectors, empty ones too, count as filled with
    zeros. Of rows that share an id, the least by label and vector counts. Empty tables give an empty result.
    """
    vectors = _prepare_vectors(embeddings, mining.scale)
    max_norm = vectors.selectExpr("coalesce(max(norm), 0D)").first()[0]
    search = _WindowSearch(vectors, max_norm, mining.block_bytes)
    chosen = vectors.join(
        anchors.selectExpr("bigint(vec_id) AS vec_id").distinct(), "vec_id", "left_semi"
    )
    queries = stage(chosen.withColumnRenamed("vec_id", "anchor_id"))

    everything = (
        "anchor_id AS set_by",
        "0L AS low",
        f"{MAX_SCORE}L AS high",
        f"norm * {max_norm}D AS top",
    )
    positives = search.fill(
        queries.selectExpr("*", *everything), True, mining.n_positives, POSITIVE_STEPS
    )
    pairs = positives.selectExpr(
        "anchor_id", "vec_id AS set_by", "score AS positive_score"
    )

    exact = "CAST(positive_score AS DECIMAL(20))"
    low = f"({exact} * {mining.min_percent} + 99) DIV 100"
    high = f"{exact} * {mining.max_percent} DIV 100"
    below = pairs.join(queries, "anchor_id").selectExpr(
        "*", f"{low} AS low", f"{high} AS high", f"{high} AS top"
    )
    negatives = search.fill(below, False, mining.n_negatives, NEGATIVE_STEPS)
    ids = "anchor_id", "set_by AS positive_id", "rank", "vec_id AS negative_id"
    triples = stage(
        negatives.join(pairs, WINDOW_KEY).selectExpr(
            *ids, "positive_score", "score AS negative_score"
        )
    )
    release(vectors, queries, positives, negatives)
    return triples


def _prepare_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    # Not-a-number compares above every other value, so this test turns it away too.
    scaled = f"transform(embedding, x -> IF(abs({scale} * double(x)) < {2.0**63}D, floor({scale} * double(x)), NULL))"
    return materialize(
        embeddings.selectExpr(
            "bigint(vec_id)", "string(label)", f"explode(array({scaled}))"
        )
        .toDF("vec_id", "label", "vector")
        .dropna()
        .filter("forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(expr("min(struct(label, vector)) AS row"))
        .select("vec_id", "row.*")
        .selectExpr("*", f"{NORM} AS norm")
    )


@dataclass(frozen=True)
class _WindowSearch:
    vectors: DataFrame
    max_norm: float
    block_bytes: int

    def fill(
        self, windows: DataFrame, same_label: bool, size: int, steps: Sequence[float]
    ) -> DataFrame:
        """The ``size`` best rows from ``low`` to ``high`` of each window. Each step looks only below the one before."""
        found = []
        unfilled = stage(
            windows.filter("low <= high").selectExpr("*", f"{size}L AS missing")
        )
        for step in (*steps, 0):
            asked = unfilled.selectExpr(
                "*",
                f"greatest(low, bigint(least(top * {step}D, {2.0**62}D))) AS threshold",
            )
            if not (blocks := self._blocks(asked)):
                break
            hits = [self._threshold_join(block, same_label, size) for block in blocks]
            found += hits
            lowered = (
                asked.join(
                    reduce(DataFrame.union, hits).groupBy(WINDOW_KEY).count(),
                    WINDOW_KEY,
                    "left",
                )
                .withColumns(
                    {
                        "missing": expr("missing - coalesce(count, 0)"),
                        "high": expr("threshold - 1"),
                    }
                )
                .filter("missing > 0 AND low <= high")
            )
            earlier = unfilled
            unfilled = stage(lowered.select(unfilled.columns))
            release(earlier)
        nothing = windows.selectExpr(
            *WINDOW_KEY, "set_by AS vec_id", "low AS score"
        ).limit(0)
        best = stage(_top_k_hits(reduce(DataFrame.union, found, nothing), size))
        release(unfilled, *found)
        return best

    def _blocks(self, windows: DataFrame) -> list[DataFrame]:
        """The anchors with their windows, dealt by hash into parts that can be broadcast."""
        anchors = windows.groupBy("anchor_id").agg(
            expr("first(label) AS label"),
            expr("first(vector) AS vector"),
            expr("collect_list(struct(set_by, threshold, high)) AS windows"),
        )
        n_bytes = anchors.selectExpr(
            "sum(16L * size(vector) + 24 * size(windows) + octet_length(label))"
        ).first()[0]
        n_blocks = n_bytes // self.block_bytes + 1 if n_bytes else 0
        return [
            anchors.filter(f"pmod(xxhash64(anchor_id), {n_blocks}) = {number}")
            for number in range(n_blocks)
        ]

    def _threshold_join(
        self, anchors: DataFrame, same_label: bool, size: int
    ) -> DataFrame:
        block = share(
            anchors.sparkSession,
            AnchorBlock(anchors.toArrow(), self.max_norm, same_label, size),
        )
        hits = materialize(
            _top_k_hits(
                _search_anchor_block(self.vectors.drop("norm"), block), size
            ).drop("rank")
        )
        block.destroy()
        return hits


class AnchorBlock:
    """Anchors with their windows, each indexed for the lowest of its thresholds."""

    def __init__(self, anchors: pa.Table, max_norm: float, same_label: bool, size: int):
        ids, self.labels, vectors, windows = (
            column.combine_chunks() for column in anchors.columns
        )
        self.ids = ids.to_numpy()
        self.same_label = same_label
        self.size = size
        self.n_windows = windows.value_lengths().to_numpy()
        self.first_window = lengths_to_offsets(self.n_windows)[:-1]
        self.set_by, self.lows, self.highs = (
            field.to_numpy() for field in windows.flatten().flatten()
        )
        self.width = pc.max(vectors.value_lengths()).as_py() or 0
        thresholds = np.minimum.reduceat(self.lows, self.first_window)
        self.index = NormIndex(as_matrix(vectors, self.width), thresholds, max_norm)

    def best_of(self, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """The best rows of each window among all these batches."""
        hits = [np.empty((3, 0), np.int64)]
        n_unsorted = 0
        lows = self.lows.copy()
        for batch in batches:
            for more in self._hits_in(batch, lows):
                hits.append(more)
                n_unsorted += more.shape[1]
                if n_unsorted > UNSORTED_HITS:
                    hits, n_unsorted = [self._leaders(hits, lows)], 0
        window, vec_id, score = self._leaders(hits, lows)
        anchor_id = np.repeat(self.ids, self.n_windows)[window]
        return pa.record_batch(
            [anchor_id, self.set_by[window], vec_id, score],
            [*WINDOW_KEY, "vec_id", "score"],
        )

    def _hits_in(self, batch: pa.RecordBatch, lows: np.ndarray) -> Iterator[np.ndarray]:
        """The window, id and score of each row in each window that it falls into."""
        own = pc.index_in(self.labels, self.labels).to_numpy()
        labels = pc.index_in(batch["label"], self.labels).fill_null(-1).to_numpy()
        ids = batch["vec_id"].to_numpy()
        for first in range(0, len(batch), ROW_BATCH_SIZE):
            rows = as_matrix(
                batch["vector"][first : first + ROW_BATCH_SIZE], self.width
            )
            for row, anchor, score in self.index.matches(rows):
                row = row + first
                is_wanted = ((labels[row] == own[anchor]) == self.same_label) & (
                    ids[row] != self.ids[anchor]
                )
                pair, window = ranges(
                    self.first_window[anchor], self.n_windows[anchor] * is_wanted
                )
                hits = np.stack([window, ids[row[pair]], score[pair]])
                yield hits[
                    :, (hits[2] >= lows[window]) & (hits[2] <= self.highs[window])
                ]

    def _leaders(self, hits: list[np.ndarray], lows: np.ndarray) -> np.ndarray:
        """The best hits of each window. ``lows`` rises for those that are full."""
        window, vec_id, score = together = np.hstack(hits)
        window, _, score = ordered = together[:, np.lexsort((vec_id, -score, window))]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        lows[window[place == self.size - 1]] = score[place == self.size - 1]
        return ordered[:, place < self.size]


def _search_anchor_block(vectors: DataFrame, block: Broadcast) -> DataFrame:
    def best_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield block.value.best_of(batches)

    return vectors.mapInArrow(best_in_task, HITS_SCHEMA)


def _top_k_hits(hits: DataFrame, size: int) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY {', '.join(WINDOW_KEY)} ORDER BY score DESC, vec_id) AS rank"
    return hits.selectExpr("*", rank).filter(f"rank <= {size}")
