"""Helpers for running NumPy code over a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardbook.llm.arrays import lengths_to_offsets, run_start_mask
from yardbook.session import distribute_package

# Small enough that the arrays derived from a slice fit in the CPU cache.
SLICE_BYTES = 2**20

BatchIterator = Iterator[pa.RecordBatch]
BatchColumns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]


def text_to_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def with_batch_columns(
    df: DataFrame, schema: str, func: Callable[..., BatchColumns], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of the ``inputs``.

    The first input must be a non-null binary or array column; its value lengths determine the
    slice size. Only the input columns are serialized to the Python workers.
    """
    distribute_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in split_by_size(_value_lengths(batch.field(0)), SLICE_BYTES):
                yield to_record_batch(
                    func(*batch[row_slice].flatten()), arrow_schema
                ).to_struct_array()

    # Mark as nondeterministic so the optimizer does not inline the UDF into a downstream filter
    # and evaluate it twice.
    batch_udf = F.arrow_udf(
        process_batches, StructType.fromDDL(schema)
    ).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    result_column = temp_column_name()
    return (
        df.withColumn(result_column, batch_udf(input_struct))
        .withColumns({name: F.col(result_column)[name] for name in arrow_schema.names})
        .drop(result_column)
    )


def map_batches(
    df: DataFrame, schema: str, func: Callable[[BatchIterator], Iterable[BatchColumns]]
) -> DataFrame:
    """Apply ``func`` to each partition's batches and return the columns it yields as a DataFrame."""
    distribute_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (to_record_batch(c, arrow_schema) for c in func(batches)),
        schema,
    )


def map_groups(
    key: str, schema: str, func: Callable[..., BatchColumns], *dfs: DataFrame
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``key`` and apply ``func`` to each group.

    ``func`` receives one in-memory table per DataFrame, so the key must guarantee small groups.
    """
    distribute_package(dfs[0].sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(*tables: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_record_batch(func(*tables), arrow_schema)])

    left, *right = (df.groupBy(key) for df in dfs)
    if right:
        return left.cogroup(*right).applyInArrow(
            lambda lhs, rhs: process_group(lhs, rhs), schema
        )
    return left.applyInArrow(lambda table: process_group(table), schema)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices that exceed ``limit`` by at most their last row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def rebatch_by_bytes(
    batches: BatchIterator, column: str, limit: int = SLICE_BYTES
) -> BatchIterator:
    """Split batches so that each has at most roughly ``limit`` bytes in the binary ``column``."""
    for batch in batches:
        for row_slice in split_by_size(_value_lengths(batch[column]), limit):
            yield batch[row_slice]


def rebatch_by_key(
    batches: BatchIterator, key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by an integer key into tables of ``target_rows`` rows.

    Groups are never split, so a table may exceed the target by up to one group.
    """
    buffered = None
    for batch in batches:
        buffered = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), batch]
        )
        while buffered.num_rows > target_rows:
            keys = buffered[key].to_numpy()
            split_index = int(np.searchsorted(keys, keys[target_rows - 1], "right"))
            if split_index == buffered.num_rows:
                break
            yield buffered[:split_index]
            buffered = buffered[split_index:]
    if buffered:
        yield buffered


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: BatchColumns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        _to_arrow_array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def _value_lengths(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).to_numpy()


def _to_arrow_array(
    column: pa.Array | pa.ChunkedArray | Sequence, dtype: pa.DataType
) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
    )
