"""Detect benchmark items in training documents using the SimHash of item-sized sliding windows.

An item's length is rounded down by at most a fifth, so that items share a few window sizes, and its central window of
that size is fingerprinted. Windows of each size slide over the document word by word. A multi-index returns all items
whose fingerprint is within a Hamming radius of the window's. Windows around each hit are then verified by their exact
weighted shingle similarity to the whole item. The benchmark is sent to every task, so documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from foreglass.llm.batches import chunks
from foreglass.llm.hashing import (
    KeyTable,
    lengths_to_offsets,
    is_run_start,
    distinct,
    segment_ids,
    concat_ranges,
    scatter,
)
from foreglass.llm.simhash import (
    ExpandedHammingIndex,
    HammingIndex,
    covered,
    sliding_fingerprints,
    window_fingerprints,
)
from foreglass.llm.tables import digest, select_id_and_text, filter_by_keys
from foreglass.llm.texts import ALPHANUMERIC, Spans, normalise_and_segment_texts, ngrams
from foreglass.runtime import materialise_as_parquet

CONTAMINATION_SCHEMA = "doc_id long, digest binary, item_id long, first_word long, n_words long, distance long, similarity double"
MAX_WORD_WEIGHT = 12
LOOKUP_BATCH_SIZE = 1 << 18

# Number of significant bits kept when rounding a window size down.
SIZE_DIGITS = 3

# A row, an item, and their best window's first word, number of words, distance and similarity.
Match = tuple[int, int, int, int, int, float]

# Shingle positions in a batch of texts, and the candidate item for each.
Places = tuple[np.ndarray, np.ndarray]

# Window starts and ends, and the candidate item for each.
Windows = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against a benchmark table of ``item_id`` and ``text``.

    Words are case-insensitive runs of letters and digits, or single characters in scripts without spaces. A shingle is
    ``n`` words, or all the words of a shorter item. Its weight is the byte length of its words, capped at 12 per word,
    so that common phrases of short words count for less. The similarity of a window and an item is their shared weight,
    including repeats, divided by the larger of their total weights. They match if it reaches ``threshold`` near a
    position where the 64-bit fingerprints differ in at most ``radius`` bits. A verbatim copy always matches, even of a
    single word.

    A document that is shorter than an item is treated as one window. Items and documents without words, including null
    and blank ones, never match.

    The cost per window grows with the number of items. Above ``screen_above`` items, a prefilter therefore skips
    fingerprinting windows that share too little weight with the items of their size to pass verification. This does not
    affect the result. A benchmark is indexed in partitions of about ``index_bytes`` of text, each with its own pass
    over the documents.
    """

    n: int = 5
    threshold: float = 0.8
    radius: int = 19
    screen_above: int = 1024
    index_bytes: int = 8 << 20

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best window for each document row and distinct item in it, breaking ties by earliest position.

        The columns are ``doc_id``, the text's ``digest``, ``item_id``, the window's ``first_word`` (zero-based) and
        ``n_words``, the Hamming ``distance`` and the ``similarity``.
        """
        return self._leaks(docs, self._parts(benchmark))

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and best ``similarity``."""
        doc_stats = self.leaks(docs, benchmark).groupBy(
            col("doc_id").alias("id"), col("digest").alias("bits")
        )
        doc_stats = doc_stats.agg(
            count_distinct(struct("item_id")).alias("n"),
            F.max("similarity").alias("best"),
        )
        doc_keys = select_id_and_text(docs).select("doc_id", digest().alias("digest"))
        join_condition = col("doc_id").eqNullSafe(col("id")) & (
            col("digest") == col("bits")
        )
        return doc_keys.join(doc_stats, join_condition, "left").select(
            "doc_id",
            col("n").isNotNull().alias("contaminated"),
            coalesce("n", lit(0)).alias("n_items"),
            coalesce("best", lit(0.0)).alias("similarity"),
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that contain no benchmark item, with all their columns.

        The last benchmark partition is applied as a map-side filter, and only matches from earlier partitions are
        anti-joined. With a single partition no document is shuffled, however many of them match.
        """
        *earlier_partitions, last_partition = self._parts(benchmark)
        if earlier_partitions:
            docs = filter_by_keys(docs, self._leaks(docs, earlier_partitions), "anti")
        return docs.filter(
            ~self._holds_an_item(last_partition.toArrow().combine_chunks())
        )

    def _parts(self, benchmark: DataFrame) -> list[DataFrame]:
        """Hash-partition and deduplicate the items, deriving the number of partitions from their total text size."""
        items = benchmark.select(
            col("item_id").cast("long"), make_valid_utf8("text").alias("text")
        )
        items = items.filter(col("text") != "")
        n_partitions = max(
            math.ceil(
                (items.agg(F.sum(octet_length("text"))).first()[0] or 0)
                / self.index_bytes
            ),
            1,
        )
        partition_id = pmod(xxhash64("item_id", "text"), lit(n_partitions))
        return [items.filter(partition_id == i).distinct() for i in range(n_partitions)]

    def _leaks(self, docs: DataFrame, partitions: Sequence[DataFrame]) -> DataFrame:
        docs = select_id_and_text(docs).select(
            "doc_id", digest().alias("digest"), make_valid_utf8("text").alias("text")
        )
        scans = (
            partial(self._scan, partition.toArrow().combine_chunks())
            for partition in partitions
        )
        return reduce(
            DataFrame.union,
            (
                materialise_as_parquet(
                    docs.mapInArrow(scan, CONTAMINATION_SCHEMA), "benchmark-leaks"
                )
                for scan in scans
            ),
        )

    def _holds_an_item(self, items: pa.Table) -> Column:
        @arrow_udf("boolean")
        def is_contaminated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = BenchmarkIndex(items["text"], self)

            def flag_matches(texts: pa.Array) -> np.ndarray:
                return np.isin(
                    np.arange(len(texts)), [row for row, *_ in index.matches(texts)]
                )

            for texts in batches:
                text_chunks = chunks([pa.record_batch({"text": texts})])
                yield pa.array(
                    np.concatenate(
                        [flag_matches(chunk["text"]) for chunk in text_chunks]
                    )
                )

        return is_contaminated(make_valid_utf8(coalesce("text", lit(""))))

    def _scan(
        self, items: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items["text"], self)
        item_ids = items["item_id"].combine_chunks()
        for chunk in chunks(batches):
            if matches := list(index.matches(chunk["text"])):
                rows, matched_items, first_word, n_words, distance, similarity = map(
                    np.array, zip(*matches)
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(rows),
                        "digest": chunk["digest"].take(rows),
                        "item_id": item_ids.take(matched_items),
                        "first_word": first_word,
                        "n_words": n_words,
                        "distance": distance,
                        "similarity": similarity,
                    }
                )


class Shingles:
    """The weighted word shingles of a batch of texts. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, words: Spans, n: int):
        self.hashes, first_words, self.bounds = ngrams(words.hashes, words.bounds, n)
        cumulative_bytes = lengths_to_offsets(
            np.minimum(words.lengths, MAX_WORD_WEIGHT)
        )
        self.weights = cumulative_bytes[first_words + n] - cumulative_bytes[first_words]
        self.weight_before = lengths_to_offsets(self.weights)
        self.rows = segment_ids(np.diff(self.bounds))

    def starts_near(
        self,
        positions: np.ndarray,
        size: ArrayLike,
        before: ArrayLike,
        after: ArrayLike,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of valid window starts around each position. A text shorter than ``size`` has one window."""
        min_start = self.bounds[self.rows[positions]]
        max_start = np.maximum(self.bounds[self.rows[positions] + 1] - size, min_start)
        return (
            np.clip(positions - before, min_start, max_start),
            np.clip(positions + after, min_start, max_start) + 1,
        )

    def ends_of(self, starts: np.ndarray, size: ArrayLike) -> np.ndarray:
        """Return the end of each window, clipped to the end of its text."""
        return np.minimum(starts + size, self.bounds[self.rows[starts] + 1])

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each window of shingles."""
        return window_fingerprints(self.hashes, self.weights, starts, ends)


class BenchmarkIndex:
    """A task-local index of the benchmark items, with one sub-index per shingle length."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, settings: Decontaminator):
        lengths = np.minimum(_tokenize_words(texts).counts, settings.n)
        self._indexes = []
        for n in distinct(lengths[lengths > 0]).tolist():
            members = np.flatnonzero(lengths == n)
            use_prefilter = len(texts) > settings.screen_above
            self._indexes.append(
                (
                    n,
                    members,
                    _ItemIndex(
                        Shingles(_tokenize_words(texts.take(members)), n),
                        settings,
                        use_prefilter,
                    ),
                )
            )

    def matches(self, texts: pa.Array) -> Iterator[Match]:
        """Yield the best window for each matching pair of text and item."""
        words = _tokenize_words(texts)
        for n, members, index in self._indexes:
            for row, item, first_word, n_shingles, *scores in index.matches(
                Shingles(words, n)
            ):
                yield row, members[item], first_word, n_shingles + n - 1, *scores


def _tokenize_words(texts: pa.Array | pa.ChunkedArray) -> Spans:
    return normalise_and_segment_texts(texts).runs(ALPHANUMERIC)


class _ItemIndex:
    """Indexes the fingerprints of items with the same shingle length, using one multi-index per window size."""

    def __init__(self, items: Shingles, settings: Decontaminator, use_prefilter: bool):
        self.items = items
        self.threshold = settings.threshold
        self.screens = use_prefilter
        self.sizes = np.diff(items.bounds)
        self.masses = np.diff(items.weight_before[items.bounds])
        truncated_bits = np.maximum(np.frexp(self.sizes)[1] - SIZE_DIGITS, 0)
        widths = self.sizes >> truncated_bits << truncated_bits
        self.margins = (self.sizes - widths) // 2
        self.whole = items.fingerprints(items.bounds[:-1], items.bounds[1:])
        central_fingerprints = items.fingerprints(
            items.bounds[:-1] + self.margins, items.bounds[:-1] + self.margins + widths
        )
        self.members = {
            width: np.flatnonzero(widths == width)
            for width in distinct(widths).tolist()
        }
        index_cls = HammingIndex if use_prefilter else ExpandedHammingIndex
        self.nearby = {
            width: index_cls(central_fingerprints[members], settings.radius)
            for width, members in self.members.items()
        }
        self.of_item = KeyTable(
            distinct(items.hashes + scatter(segment_ids(self.sizes)))
        )
        if use_prefilter:
            self.of_any = KeyTable(distinct(items.hashes))
            self.of_size = KeyTable(
                distinct(items.hashes + scatter(np.repeat(self.sizes, self.sizes)))
            )

    def matches(self, docs: Shingles) -> Iterator[Match]:
        """Yield the best window for each matching pair of row and item, with its length in shingles."""
        best_matches = {}
        hits = self._among_screened(docs) if self.screens else self._among_all(docs)
        for starts, ends, items in _batch_windows(
            self._around(docs, *self._not_by_chance(docs, hits))
        ):
            max_weights = np.maximum(
                docs.weight_before[ends] - docs.weight_before[starts],
                self.masses[items],
            )
            upper_bounds = self._weight_on_item(docs, starts, ends, items) / max_weights
            candidates = np.flatnonzero(upper_bounds >= self.threshold)
            # Verify the highest upper bounds first, so that most remaining windows can be pruned.
            for k in candidates[np.argsort(-upper_bounds[candidates], kind="stable")]:
                pair = docs.rows[starts[k]], items[k]
                current_best = best_matches.get(pair, (self.threshold, -math.inf))
                if (upper_bounds[k], -starts[k]) > current_best:
                    similarity = (
                        self._shared_weight(docs.hashes[starts[k] : ends[k]], items[k])
                        / max_weights[k]
                    )
                    if (similarity, -starts[k]) > current_best:
                        best_matches[pair] = similarity, -starts[k], starts[k], ends[k]
        for (row, item), (similarity, _, start, end) in best_matches.items():
            distance = int(
                docs.fingerprints(np.array([start]), np.array([end]))[0]
                ^ self.whole[item]
            ).bit_count()
            yield row, item, start - docs.bounds[row], end - start, distance, similarity

    def _among_all(self, docs: Shingles) -> Iterator[Places]:
        """Yield the start of every window within the Hamming radius of an item, along with that item."""
        for width, offset, fingerprints in sliding_fingerprints(
            docs.hashes, docs.weights, list(self.members)
        ):
            windows, items, _ = self.nearby[width].within_radius(fingerprints)
            is_in_bounds = (
                offset + windows + width <= docs.bounds[docs.rows[offset + windows] + 1]
            )
            yield offset + windows[is_in_bounds], self.members[width][
                items[is_in_bounds]
            ]
        lengths = np.diff(docs.bounds)
        for width in self.members:
            yield from self._among(
                docs, width, docs.bounds[:-1][(lengths > 0) & (lengths < width)]
            )

    def _among_screened(self, docs: Shingles) -> Iterator[Places]:
        """Like :meth:`_among_all`, but search only near windows that share enough weight with items of their size."""
        indexed_positions = np.flatnonzero(self.of_any.find(docs.hashes) >= 0)
        for width, members in self.members.items():
            for size in distinct(self.sizes[members]):
                positions = indexed_positions[
                    self.of_size.find(
                        docs.hashes[indexed_positions] + scatter(np.array([size]))
                    )
                    >= 0
                ]
                starts = covered(
                    *docs.starts_near(positions, size, before=size - 1, after=0)
                )
                ends = docs.ends_of(starts, size)
                cumulative_weights = lengths_to_offsets(docs.weights[positions])
                matched_weights = (
                    cumulative_weights[np.searchsorted(positions, ends)]
                    - cumulative_weights[np.searchsorted(positions, starts)]
                )
                candidates = starts[
                    matched_weights
                    / (docs.weight_before[ends] - docs.weight_before[starts])
                    >= self.threshold
                ]
                yield from self._among(
                    docs,
                    width,
                    covered(
                        *docs.starts_near(candidates, width, before=size, after=size)
                    ),
                )

    def _among(
        self, docs: Shingles, width: int, starts: np.ndarray
    ) -> Iterator[Places]:
        if len(starts):
            windows, items, _ = self.nearby[width].within_radius(
                docs.fingerprints(starts, docs.ends_of(starts, width))
            )
            yield starts[windows], self.members[width][items]

    def _not_by_chance(self, docs: Shingles, hits: Iterable[Places]) -> Places:
        """Drop false-positive SimHash hits with a prefix filter.

        The prefix exceeds the unmatched weight that the threshold allows, so a true match must share a shingle in it.
        """
        filtered_hits = [np.zeros((2, 0), np.int64)]
        for positions, items in hits:
            margins = self.margins[items]
            sizes = self.sizes[items]
            starts = docs.starts_near(positions, sizes, before=margins, after=0)[0]
            low = docs.weight_before[starts]
            high = docs.weight_before[docs.ends_of(starts, sizes)]
            prefix_cutoffs = (
                low + ((1 - self.threshold) * (high - low)).astype(np.int64) + 2
            )
            batches = _batch_windows(
                (
                    starts,
                    np.searchsorted(
                        docs.weight_before, np.minimum(prefix_cutoffs, high)
                    ),
                    items,
                )
            )
            has_overlap = (
                np.concatenate(
                    [[], *(self._weight_on_item(docs, *batch) for batch in batches)]
                )
                > 0
            )
            filtered_hits.append([positions[has_overlap], items[has_overlap]])
        return tuple(np.hstack(filtered_hits))

    def _around(
        self, docs: Shingles, positions: np.ndarray, items: np.ndarray
    ) -> Windows:
        """Return the distinct item-sized windows that start within one item length of a hit for that item."""
        order = np.lexsort((positions, items))
        sizes = self.sizes[items[order]]
        offsets = items[order] * (len(docs.hashes) + 1)
        lows, highs = docs.starts_near(
            positions[order], sizes, before=sizes, after=sizes
        )
        items, starts = np.divmod(
            covered(offsets + lows, offsets + highs), len(docs.hashes) + 1
        )
        return starts, docs.ends_of(starts, self.sizes[items]), items

    def _weight_on_item(
        self, docs: Shingles, starts: np.ndarray, ends: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Sum the weight of each window's shingles that occur in its item.

        This is an upper bound on the shared weight, and is exact unless shingles repeat.
        """
        positions = concat_ranges(starts, ends - starts)
        windows = segment_ids(ends - starts)
        hits = np.flatnonzero(
            self.of_item.find(docs.hashes[positions] + scatter(items)[windows]) >= 0
        )
        return np.bincount(windows[hits], docs.weights[positions[hits]], len(starts))

    def _shared_weight(self, window: np.ndarray, item: int) -> int:
        item_slice = slice(self.items.bounds[item], self.items.bounds[item + 1])
        hashes, positions, item_counts = np.unique(
            self.items.hashes[item_slice], return_index=True, return_counts=True
        )
        window = np.sort(window)
        window_counts = np.searchsorted(window, hashes, "right") - np.searchsorted(
            window, hashes
        )
        return (
            np.minimum(item_counts, window_counts)
            @ self.items.weights[item_slice][positions]
        )


def _batch_windows(windows: Windows) -> Iterator[Windows]:
    """Split windows into non-empty batches with a bounded number of shingles."""
    starts, ends, _ = windows
    batch_starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(ends - starts)[:-1] // LOOKUP_BATCH_SIZE)
    )
    return (
        tuple(column[low:high] for column in windows)
        for low, high in pairwise([*batch_starts, len(starts)])
    )
