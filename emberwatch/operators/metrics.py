"""Per-source row counts, collected as observed metrics during writes to avoid rescanning tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr


class SourceCounts:
    """Row counters for each source in the ``sources`` table.

    Observed metrics cannot be grouped, so each counter is a frequent-items sketch. Its capacity covers every source,
    which makes it exact, and its per-row cost does not grow with the number of sources.
    """

    def __init__(self, sources: DataFrame):
        self._spark = sources.sparkSession
        self._room = sources.count() + 16
        self._observations: list[Observation] = []

    def counting(self, **conditions: str) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that counts the rows matching each condition. Only rows of known sources may match.

        Apply it immediately before a write, where Spark counts each partition once regardless of task retries.
        """

        def observe_counts(df: DataFrame) -> DataFrame:
            self._observations.append(observation := Observation())
            counter_expr = f"approx_top_k(IF({{}}, source_name, NULL), {self._room}, {self._room}) AS {{}}".format
            return df.observe(
                observation,
                *(
                    expr(counter_expr(condition, name))
                    for name, condition in conditions.items()
                ),
            )

        return observe_counts

    def table(self, counter_names: Sequence[str]) -> DataFrame:
        """Return ``source_name`` and the given counters, null where no rows matched. Blocks until the writes finish."""
        rows_by_source: dict[str | None, dict] = defaultdict(dict)
        for observation in self._observations:
            for name, counts in observation.get.items():
                for source, count in counts:
                    rows_by_source[source] |= {"source_name": source, name: count}
        rows_by_source.pop(None, None)
        schema = pa.schema(
            {"source_name": pa.string(), **dict.fromkeys(counter_names, pa.int64())}
        )
        return self._spark.createDataFrame(
            pa.Table.from_pylist(list(rows_by_source.values()), schema)
        )
