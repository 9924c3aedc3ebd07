"""Helpers for running vectorized kernels over a partition in size-bounded slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

SLICE_BYTES = 2**20


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each slice of the input. The kernel yields mappings of column name to values.

    A slice holds at most ``slice_bytes`` bytes or list elements of the ``sized_by`` column plus one row, so the
    kernel's memory use is bounded by the longest text rather than the partition size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch[sized_by].type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(
                length_fn(batch[sized_by]).to_numpy(), slice_bytes
            ):
                for columns in kernel(batch[row_slice]):
                    yield pa.record_batch(
                        [
                            pa.array(columns[field.name], field.type)
                            for field in arrow_schema
                        ],
                        arrow_schema,
                    )

    return df.mapInArrow(process_partition, spark_schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into contiguous slices, each with a total size of at most ``limit`` plus one item."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: the range index of each value, and the values themselves."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unpack_binary(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat array of ``dtype`` and the row offsets into that array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a flat array and row offsets; the inverse of ``unpack_binary``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, data.tobytes()))],
    )


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each worker process deserializes it once."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, model: Any):
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
