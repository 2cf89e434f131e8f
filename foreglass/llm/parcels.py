"""Batch small records into one message row per sender and receiver to avoid Spark's per-row shuffle overhead."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from foreglass.llm.batches import binary_column, to_buffer_and_offsets
from foreglass.llm.hashing import is_run_start

MESSAGE_SCHEMA = "receiver long, sender long, records binary"


def to_record_array(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a record array from equal-length columns. Omitted fields default to zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def select(records: np.ndarray, indexer: np.ndarray) -> np.ndarray:
    """Return ``records[indexer]`` by copying raw bytes, which is much faster than copying field by field."""
    return records.view(f"V{records.itemsize}")[indexer].view(records.dtype)


def pack(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Serialise records into one ``MESSAGE_SCHEMA`` row per receiver."""
    order = np.argsort(receivers, kind="stable")
    starts = np.flatnonzero(is_run_start(receivers[order]))
    payloads = binary_column(
        select(records, order).view(np.uint8),
        np.append(starts, len(order)) * records.itemsize,
    )
    receiver_ids = receivers[order[starts]].astype(np.int64)
    return pa.table(
        {
            "receiver": receiver_ids,
            "sender": np.full_like(receiver_ids, sender),
            "records": payloads,
        }
    )


def unpack(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise ``MESSAGE_SCHEMA`` rows, returning the records and each record's sender."""
    buffer, offsets = to_buffer_and_offsets(messages["records"])
    senders = np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
    )
    return np.frombuffer(buffer, dtype), senders
