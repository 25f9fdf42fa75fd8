"""Helpers for running vectorized code over size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetgauge.llm.documents import unique_column_name

# Vectorized code uses up to 100 bytes of memory per byte of text, so keep slices small.
SLICE_SIZE = 2**19

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and let Python workers import an uninstalled source checkout."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to slices of `input_col`.

    `compute_fn` returns one array per column, and only `input_col` is serialized to Python. The
    function is broadcast so that a model loads once per worker rather than once per task; it must
    be picklable and of bounded size.
    """
    configure_workers(df.sparkSession)
    broadcast_fn = df.sparkSession.sparkContext.broadcast(compute_fn)
    # Release memory freed after fitting or loading a model, which this process would retain.
    pa.system_memory_pool().release_unused()
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_slice(values: pa.Array) -> pa.Array:
        arrays = [
            pa.array(array, field.type)
            for array, field in zip(broadcast_fn.value(values), fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_slice(values[span]) for span in iter_slices(values, slice_size)]
        )

    # Mark as nondeterministic so that a filter on the result does not evaluate the UDF again.
    compute_udf = F.arrow_udf(process_batch, result_type).asNondeterministic()
    temp_col = unique_column_name(df, "computed")
    columns = {field.name: F.col(temp_col)[field.name] for field in fields}
    return (
        df.withColumn(temp_col, compute_udf(input_col))
        .withColumns(columns)
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each partition's batches. It yields lists of arrays matching `schema`."""
    configure_workers(df.sparkSession)
    arrow_schema = pa.schema(list(to_arrow_type(StructType.fromDDL(schema))))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in map_fn(batches):
            typed_arrays = [
                pa.array(array, field.type)
                for array, field in zip(arrays, arrow_schema)
            ]
            yield pa.record_batch(typed_arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of about `size` bytes or list elements, without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)[:-1]
    return iter_equal_runs(starts // size)


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each maximal run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if stop > start
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and the offsets of each text in it."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from flat `values` and the offsets in `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
