"""Exact substring deduplication across documents, using a sharded suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* is its minimizer: the minimum hash among its
substrings of a fixed, shorter length. Equal windows have equal anchors, so suffixes can be sharded by anchor without
losing a match. Adjacent windows usually share an anchor and are shuffled together as one *segment*.

1. Documents are hash-partitioned into buckets, which send only their anchors to the shards.
2. Shards report which anchors occur in multiple documents. Other suffixes cannot match and are not shuffled.
3. Buckets send the segments of the shared anchors. To limit skew, segments of a hot anchor are split into single
   windows and sharded by a hash of the whole window. Among a bucket's equal windows, only the first goes to that
   shard; the duplicates go to the shard with the same number as the bucket.
4. Shards sort their suffixes and compute the longest-previous-factor array. Where it reaches ``min_length``, the
   window duplicates one in an earlier document.
5. Buckets remove the duplicate windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from foreglass.llm.batches import binary_column, list_column
from foreglass.llm.hashing import (
    GOLDEN_GAMMA,
    MULTIPLIERS,
    KeyTable,
    lengths_to_offsets,
    is_run_start,
    mix64,
    segment_ids,
    concat_ranges,
)
from foreglass.llm.parcels import MESSAGE_SCHEMA, pack, to_record_array, select, unpack
from foreglass.llm.suffix_arrays import longest_previous_factors
from foreglass.llm.tables import (
    MAX_ID,
    digest,
    id_sort_key,
    select_id_and_text,
    filter_by_keys,
    with_duplicate_index,
    replicate_per_salt,
    row_salt,
    salt_bitmask,
)
from foreglass.llm.texts import TextBuffer
from foreglass.runtime import get_core_count, scratch_tables, materialise_as_parquet

RESULT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
MIN_SUPPORTED_LENGTH = 12
SCAN_BYTES = 1 << 15
SLICE_SEGMENTS = 1 << 14

ANCHOR_COUNT = np.dtype([("anchor", "<u4"), ("count", "u1")])
SHARED_ANCHOR = np.dtype([("anchor", "<u4"), ("is_hot", "?")])
# A window with a representative in its own document is removed only if that representative is.
# ``twin`` is the representative's start offset plus one, or 0 if there is none.
REPEAT = np.dtype([("start", "<u4"), ("n_windows", "<u2"), ("twin", "<u4")])


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = 50,
    bucket_bytes: int = 4 << 20,
    hot_count: int = 4096,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, as
    ``[start, end)``), ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with U+FFFD for split characters).

    Matches are evaluated on the original input and never cross document boundaries. Repeats within a document are
    kept, and rows with the same id are not deduplicated against each other. Null ids sort last. The result is exact:
    ``bucket_bytes`` and ``hot_count`` (the occurrence threshold for splitting an anchor) only affect partitioning.
    """
    if min_length < MIN_SUPPORTED_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_SUPPORTED_LENGTH}")
    docs = select_id_and_text(docs)
    duplicates, n_bytes = _find_exact_duplicates(docs, min_length)
    n_buckets = max(
        math.ceil(n_bytes / bucket_bytes), get_core_count(docs.sparkSession)
    )
    stages = _DedupStages(min_length, n_buckets, hot_count)

    buckets = _assign_buckets(docs, duplicates, n_buckets).groupBy("bucket")
    counts = buckets.applyInArrow(
        lambda rows: stages.count_anchors(rows), MESSAGE_SCHEMA
    )
    shared = counts.groupBy("receiver").applyInArrow(
        lambda messages: stages.find_shared(messages), MESSAGE_SCHEMA
    )
    segments = buckets.cogroup(shared.groupBy("receiver")).applyInArrow(
        lambda rows, messages: stages.send_segments(rows, messages), MESSAGE_SCHEMA
    )
    repeats = segments.groupBy("receiver").applyInArrow(
        lambda messages: stages.find_repeats(messages), MESSAGE_SCHEMA
    )
    trimmed = buckets.cogroup(repeats.groupBy("receiver")).applyInArrow(
        lambda rows, messages: stages.cut_out(rows, messages), RESULT
    )

    full_span = array(
        struct(lit(0).cast("long").alias("start"), col("n_bytes").alias("end"))
    )
    emptied = duplicates.filter("is_later").select(
        "doc_id", "n_bytes", full_span.alias("spans"), lit(b"").alias("kept")
    )
    return trimmed.unionByName(emptied).withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


def _find_exact_duplicates(docs: DataFrame, min_length: int) -> tuple[DataFrame, int]:
    """Return the rows whose full text is duplicated, and the corpus size in bytes.

    Rows flagged ``is_later`` can be emptied without going through the suffix sort.
    """
    with scratch_tables(docs.sparkSession, "text-sizes") as materialise:
        n_bytes = octet_length("text").cast("long").alias("n_bytes")
        rows = materialise(
            docs.select("doc_id", digest().alias("digest"), n_bytes, row_salt())
        )
        groups = rows.groupBy("digest").agg(
            F.min(id_sort_key()).alias("first"), count("*").alias("n"), salt_bitmask()
        )
        duplicates = rows.join(
            replicate_per_salt(groups.filter(col("n") > 1)), ["digest", "salt"]
        )
        is_later = (col("n_bytes") >= min_length) & (id_sort_key() > col("first"))
        total_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 0
        return (
            materialise_as_parquet(
                duplicates.select(
                    "doc_id", "digest", "n_bytes", is_later.alias("is_later")
                ),
                "copies",
            ),
            total_bytes,
        )


def _assign_buckets(
    docs: DataFrame, duplicates: DataFrame, n_buckets: int
) -> DataFrame:
    """Assign a ``bucket`` to each row not flagged ``is_later``, spreading even identical rows across buckets."""
    keys = (
        duplicates.groupBy("doc_id", "digest", "is_later")
        .count()
        .filter("is_later OR count > 1")
    )
    keys = materialise_as_parquet(keys, "copy-keys")
    rows = filter_by_keys(docs, keys, "anti").withColumn(
        "repeat_no", lit(0).cast("long")
    )
    if not (repeated_keys := keys.filter("NOT is_later")).isEmpty():
        rows = rows.unionByName(
            with_duplicate_index(filter_by_keys(docs, repeated_keys, "semi"))
        )
    return rows.select(
        "doc_id", "text", pmod(xxhash64(*rows.columns), lit(n_buckets)).alias("bucket")
    )


class _Bucket:
    """A bucket's documents, sorted deterministically so that byte offsets are stable across steps and task retries."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["bucket"][0].as_py()
        self.ids = rows["doc_id"]
        self.positions = self.ids.fill_null(MAX_ID).to_numpy()
        self.texts = TextBuffer(rows["text"])

    def rows_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.bounds, offsets, "right") - 1


@dataclass(frozen=True)
class _DedupStages:
    """The per-bucket and per-shard steps of the deduplication pipeline.

    An anchor's 64-bit key holds its shard in the upper 32 bits and a hash in the lower 32. Key collisions are
    harmless: colliding anchors are sorted together, but matches are decided by comparing bytes.
    """

    min_length: int
    n_shards: int
    hot_count: int

    @property
    def anchor_length(self) -> int:
        """A power of two, long enough to make chance matches rare but short enough for many candidates per window."""
        return 1 << int(math.log2(0.7 * self.min_length))

    @property
    def max_windows(self) -> int:
        """The maximum windows per segment, equal to the number that can contain one occurrence of an anchor."""
        return self.min_length - self.anchor_length + 1

    @property
    def segment(self) -> np.dtype:
        """The record dtype of a shuffled segment.

        ``is_copy`` marks a duplicate within the bucket. Its bytes are zeroed and ``position`` holds its ``twin`` value.
        """
        header = [
            ("position", "<i8"),
            ("start", "<u4"),
            ("route", "<u2"),
            ("n_windows", "<u2"),
            ("is_copy", "?"),
        ]
        return np.dtype(
            [*header, ("bytes", "u1", self.min_length + self.max_windows - 1)]
        )

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Step 1: count a bucket's anchors. An anchor found in only one document counts once, even if it repeats."""
        bucket = _Bucket(rows)
        starts, _, anchors = self._segments(bucket)
        order = np.argsort(anchors)
        anchors = anchors[order]
        positions = bucket.positions[bucket.rows_at(starts)][order]
        run_starts = np.flatnonzero(is_run_start(anchors))
        in_multiple_docs = np.minimum.reduceat(
            positions, run_starts
        ) != np.maximum.reduceat(positions, run_starts)
        counts = np.where(
            in_multiple_docs,
            np.minimum(np.diff(run_starts, append=len(anchors)), 255),
            1,
        )
        anchors = anchors[run_starts]
        return pack(
            to_record_array(ANCHOR_COUNT, anchor=anchors, count=counts),
            anchors >> 32,
            bucket.number,
        )

    def find_shared(self, messages: pa.Table) -> pa.Table:
        """Step 2: report the anchors shared by multiple documents back to their buckets, flagging hot anchors."""
        records, buckets = unpack(messages, ANCHOR_COUNT)
        group_ids = np.unique(records["anchor"], return_inverse=True)[1]
        totals = np.bincount(group_ids, records["count"])[group_ids]
        shared = totals > 1
        replies = to_record_array(
            SHARED_ANCHOR,
            anchor=records["anchor"][shared],
            is_hot=totals[shared] >= self.hot_count,
        )
        return pack(replies, buckets[shared], messages["receiver"][0].as_py())

    def send_segments(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Step 3: send the segments of shared anchors to the shards, splitting those of hot anchors into windows."""
        bucket = _Bucket(rows)
        replies, shards = unpack(messages, SHARED_ANCHOR)
        starts, n_windows, anchors = self._segments(bucket)
        reply_indices = KeyTable(shards << 32 | replies["anchor"]).find(anchors)
        shared_indices = np.flatnonzero(reply_indices >= 0)
        shared_indices = shared_indices[np.argsort(anchors[shared_indices])]
        width = self.segment["bytes"].itemsize
        content = sliding_window_view(np.pad(bucket.texts.data, (0, width)), width)

        def route_records(records: np.ndarray, routes: np.ndarray) -> pa.Table:
            return pack(
                records,
                np.where(records["is_copy"], bucket.number, routes >> 32),
                bucket.number,
            )

        def build_messages(batch: np.ndarray) -> Iterator[pa.Table]:
            segments = self._records(
                bucket, content, starts[batch], n_windows[batch], anchors[batch]
            )
            needs_split = replies["is_hot"][reply_indices[batch]] & ~segments["is_copy"]
            yield route_records(
                select(segments, ~needs_split), anchors[batch[~needs_split]]
            )
            hot_starts = concat_ranges(
                starts[batch[needs_split]], n_windows[batch[needs_split]]
            )
            routes = self._window_routes(bucket.texts, hot_starts)
            yield route_records(
                _with_representatives(
                    self._records(
                        bucket, content, hot_starts, np.ones_like(hot_starts), routes
                    )
                ),
                routes,
            )

        batches = np.array_split(
            shared_indices, len(shared_indices) // SLICE_SEGMENTS + 1
        )
        return pa.concat_tables(
            table for batch in batches for table in build_messages(batch)
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Step 4: find a shard's duplicate windows, in batches that never split a routing key."""
        segments, buckets = unpack(messages, self.segment)
        shard = messages["receiver"][0].as_py()
        order = np.argsort(segments["route"], kind="stable")
        routes = segments["route"][order]
        batch_starts = np.unique(np.searchsorted(routes, routes[::SLICE_SEGMENTS]))
        results = [
            self._repeats(segments, order[start:end])
            for start, end in pairwise([*batch_starts, len(order)])
        ]
        indices, offsets, n_windows = (
            np.concatenate(column) for column in zip(*results)
        )
        twins = segments["position"][indices] * segments["is_copy"][indices]
        repeats = to_record_array(
            REPEAT,
            start=segments["start"][indices] + offsets,
            n_windows=n_windows,
            twin=twins,
        )
        return pack(repeats, buckets[indices], shard)

    def cut_out(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Step 5: merge the duplicate windows into spans and remove them from the bucket's documents."""
        bucket = _Bucket(rows)
        bounds = bucket.texts.bounds
        repeats = unpack(messages, REPEAT)[0]
        is_confirmed = repeats["twin"] == 0
        repeats = select(
            repeats,
            is_confirmed | np.isin(repeats["twin"], repeats["start"][is_confirmed] + 1),
        )
        repeats = select(repeats, np.argsort(repeats["start"]))
        starts = repeats["start"].astype(np.int64)
        ends = starts + repeats["n_windows"] + (self.min_length - 1)
        is_span_start = is_run_start(bucket.rows_at(starts))
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=bucket.texts.size
        )
        kept_bytes = bucket.texts.data[
            np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        ]
        span_bounds = np.searchsorted(starts, bounds)
        doc_starts = bounds[bucket.rows_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": bucket.ids,
                "n_bytes": np.diff(bounds),
                "spans": list_column(spans, span_bounds),
                "kept": binary_column(
                    kept_bytes, bounds - lengths_to_offsets(ends - starts)[span_bounds]
                ),
            }
        )

    def _segments(self, bucket: _Bucket) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start offset, window count and anchor key. Every window is in exactly one segment."""
        texts = bucket.texts
        n_starts = max(texts.size - self.min_length + 1, 0)
        stops = np.maximum(texts.bounds[1:] - self.min_length + 1, texts.bounds[:-1])
        is_boundary = np.zeros(texts.size + 1, bool)
        is_boundary[texts.bounds] = is_boundary[stops] = True
        minima = [np.zeros(0, np.uint64)]
        for start in range(0, n_starts, SCAN_BYTES):
            end = min(start + SCAN_BYTES, n_starts)
            hashes = self._least_hashes(texts.octets[start : end + self.min_length - 8])
            is_boundary[start:end] |= is_run_start(hashes)
            minima.append(hashes[np.flatnonzero(is_boundary[start:end])])
        starts = np.flatnonzero(is_boundary[:n_starts])
        minima = np.concatenate(minima)
        lengths = np.diff(starts, append=n_starts)

        # Split the long single-anchor runs that periodic text produces. Drop runs that cross a document boundary.
        n_segments = np.where(
            starts < stops[bucket.rows_at(starts)], -(-lengths // self.max_windows), 0
        )
        runs = segment_ids(n_segments)
        offsets = self.max_windows * concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        return (
            starts[runs] + offsets,
            np.minimum(lengths[runs] - offsets, self.max_windows),
            self._name(minima[runs]),
        )

    def _least_hashes(self, octets: np.ndarray) -> np.ndarray:
        """Return each window's anchor hash, computing both the substring hashes and the sliding minimum by doubling."""
        hashes = octets * np.uint64(GOLDEN_GAMMA)
        length = 8
        while length < self.anchor_length:
            left = hashes[:-length]
            hashes = (left ^ (left >> 29)) * np.uint64(
                MULTIPLIERS[0] + length
            ) + hashes[length:]
            length = 2 * length
        width = 1
        while step := min(width, self.max_windows - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes

    def _window_routes(self, texts: TextBuffer, starts: np.ndarray) -> np.ndarray:
        hashes = texts.octets[starts + self.min_length - 8]
        for offset in range(0, self.min_length - 8, 8):
            hashes = mix64(hashes) + texts.octets[starts + offset]
        return self._name(hashes)

    def _name(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % np.uint64(self.n_shards << 32)).view(np.int64)

    def _records(
        self,
        bucket: _Bucket,
        content: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray,
        routes: np.ndarray,
    ) -> np.ndarray:
        positions = bucket.positions[bucket.rows_at(starts)]
        matrix = content[starts] * (
            np.arange(content.shape[1]) < (n_windows + self.min_length - 1)[:, None]
        )
        is_copy = _is_duplicate_segment(matrix, n_windows, positions)
        matrix[is_copy] = positions[is_copy] = 0
        header = {
            "position": positions,
            "start": starts,
            "route": routes,
            "n_windows": n_windows,
            "is_copy": is_copy,
        }
        return to_record_array(self.segment, **header, bytes=matrix)

    def _repeats(
        self, shard_segments: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment index, offset within the segment and length of each run of duplicate windows."""
        segments = select(shard_segments, indices)
        matrix = segments["bytes"]
        n_windows = segments["n_windows"]
        positions = segments["position"]
        is_copy = segments["is_copy"].copy()
        is_copy[~is_copy] = _is_duplicate_segment(
            matrix[~is_copy], n_windows[~is_copy], positions[~is_copy]
        )
        is_repeat = np.arange(self.max_windows + 1) < n_windows[:, None]
        rows, columns = np.nonzero(is_repeat & ~is_copy[:, None])
        if len(rows):
            suffixes = sliding_window_view(matrix, self.min_length, axis=1)[
                rows, columns
            ]
            is_repeat[rows, columns] = (
                longest_previous_factors(suffixes, positions[rows], self.min_length) > 0
            )
        edges = np.flatnonzero(np.diff(is_repeat.ravel(), prepend=False))
        rows, columns = np.divmod(edges[::2], self.max_windows + 1)
        return indices[rows], columns, edges[1::2] - edges[::2]


def _is_duplicate_segment(
    matrix: np.ndarray, n_windows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Flag segments identical to one with a smaller position. Their suffixes can be omitted from the suffix array."""
    group_ids = _factorize_segments(matrix, n_windows)
    min_positions = np.full(len(group_ids), MAX_ID)
    np.minimum.at(min_positions, group_ids, positions)
    return positions > min_positions[group_ids]


def _with_representatives(windows: np.ndarray) -> np.ndarray:
    """Make the first of each group of equal windows its representative, and mark the rest as its copies in place.

    Only windows not yet flagged ``is_copy`` are considered, so all windows in a group have the same document id.
    """
    indices = np.flatnonzero(~windows["is_copy"])
    group_ids = _factorize_segments(
        windows["bytes"][indices], windows["n_windows"][indices]
    )
    representatives = indices[np.unique(group_ids, return_index=True)[1][group_ids]]
    duplicates = indices[indices != representatives]
    representatives = representatives[indices != representatives]
    windows["is_copy"][duplicates], windows["bytes"][duplicates] = True, 0
    windows["position"][duplicates] = windows["start"][representatives] + 1
    return windows


def _factorize_segments(matrix: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Return a zero-based group id for each segment, shared by identical segments."""
    keys = np.hstack([matrix, n_windows.astype("<u2")[:, None].view(np.uint8)])
    return (
        binary_column(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
        .dictionary_encode()
        .indices.to_numpy()
    )
