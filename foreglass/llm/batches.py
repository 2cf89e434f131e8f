"""Convert string, binary and array columns between Arrow and NumPy, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from foreglass.llm.hashing import lengths_to_offsets, is_run_start

CHUNK_BYTES = 1 << 20


def to_buffer_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[memoryview, np.ndarray]:
    """Return a string or binary column as a contiguous byte buffer and the offsets that delimit its values."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return memoryview(b""), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(data: np.ndarray | memoryview, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of :func:`to_buffer_and_offsets`."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices to bound task memory.

    Each slice holds at most ``chunk_bytes`` of ``text``, not counting its last row.
    """
    for batch in batches:
        byte_lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        chunk_starts = np.flatnonzero(
            is_run_start(lengths_to_offsets(byte_lengths)[:-1] // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def make_text_udf(
    func: Callable[[pa.Array], np.ndarray | pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF that processes texts in chunks, after replacing invalid UTF-8."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk["text"]))
            for chunk in chunks([pa.record_batch({"text": texts})])
        ]
        return pa.concat_arrays(results)

    return lambda text: arrow_udf(apply_in_chunks, return_type)(make_valid_utf8(text))
