"""Running Python over a table in Arrow blocks whose size is bounded in bytes, not in rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20
BLOCK_BYTES = 4 * MEGABYTE
# What a row and an element of a list are taken to weigh, besides their strings.
ROW_BYTES, ELEMENT_BYTES = 64, 32


def map_blocks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``work`` to every block of ``rows``. It returns one array or list for each column of ``schema``."""
    return map_partitions(rows, lambda blocks: map(work, blocks), schema, block_bytes)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like ``map_blocks``, for ``work`` that takes all blocks of a partition in order and yields its columns."""
    columns = StructType.fromDDL(schema)
    fields = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in work(rebatch_by_size(batches, block_bytes)):
            if len(result) and len(result[0]):
                arrays = [
                    _as_array(values, field.type)
                    for values, field in zip(result, fields, strict=True)
                ]
                yield pa.record_batch(arrays, schema=fields)

    return rows.mapInArrow(run, columns)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks that end with the row that fills ``block_bytes``, however they were batched."""
    held, room = [], block_bytes
    for batch in batches:
        filled = lengths_to_offsets(_estimate_row_bytes(batch))
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(filled, filled[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room -= filled[stop] - filled[start]
            start = stop
            if room <= 0:
                yield _concat_batches(held)
                held, room = [], block_bytes
    if held:
        yield _concat_batches(held)


def rows_to_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Turn the rows that some work made into the columns that it has to return."""
    return list(zip(*rows))


def iter_rows(block: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a block as tuples of Python values."""
    return zip(*(column.to_pylist() for column in block.columns))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several adjoining parts starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each position is the first or differs from the one before it in any of the ``keys``."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets of its values in them. Copies no text."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that a binary column holds, and the offsets of its values in them."""
    data, offsets = get_bytes_and_offsets(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return data.view(kind), offsets // np.dtype(kind).itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data[offsets[i]:offsets[i + 1]]`` for every i, as a binary array. Copies no data."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), ROW_BYTES, np.int64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += (
                pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
                * ELEMENT_BYTES
            )
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def _as_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
