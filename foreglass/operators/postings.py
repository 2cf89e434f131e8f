"""Top-k similarity search over sparse vectors within a single task, using posting lists.

Query entries are indexed by term. A corpus row is compared only with the queries that share a term with it, so the
cost depends on the shared terms, not on the number of pairs or the vocabulary size. All other pairs have similarity 0
and are generated only while they could still enter a query's top k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of products and pair sums per chunk, chosen so that both fit in the CPU cache.
PRODUCTS_AT_ONCE, PAIRS_AT_ONCE = 1 << 14, 1 << 17


class Matches(NamedTuple):
    """Parallel arrays of query index, corpus row ID and similarity."""

    queries: np.ndarray
    ids: np.ndarray
    similarities: np.ndarray

    def take(self, indexer: np.ndarray) -> Matches:
        """Select matches by index array or boolean mask."""
        return Matches(*(column[indexer] for column in self))


class TopKMatches:
    """Accumulator for each query's top ``k`` matches, ranked by rounded ``similarity * scale``, then by lowest ID."""

    def __init__(self, n_queries: int, k: int, scale: float):
        self._k = k
        self._scale = scale
        self._n_waiting = 0
        self._parts = [
            Matches(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        ]
        self._bars = np.full(n_queries, -np.inf)
        self._last_ids = np.zeros(n_queries, np.int64)
        self._unsettled = np.arange(n_queries)
        self.floors = np.full(n_queries, -np.inf)
        """Per-query lower bound on the similarity needed to enter the top k. The bounds are raised in place."""

    def with_room_for_zero(self, row_id: int) -> np.ndarray:
        """Return the queries whose top k this row could enter with similarity 0."""
        return self._unsettled[self._gets_on(self._unsettled, 0, row_id)]

    def offer(self, candidates: Matches) -> None:
        """Buffer the qualifying candidates, and re-rank once ``k * n_queries`` are pending."""
        candidates = candidates.take(
            self._gets_on(
                candidates.queries,
                np.rint(candidates.similarities * self._scale),
                candidates.ids,
            )
        )
        if len(candidates.ids):
            self._parts.append(candidates)
            self._n_waiting += len(candidates.ids)
            if self._n_waiting >= self._k * len(self.floors):
                self.ranked()

    def ranked(self) -> Matches:
        """Merge the buffered candidates and return the top-k matches, ordered by query and rank."""
        pairs = _concat_matches(*self._parts)
        pairs = pairs.take(
            np.lexsort(
                (pairs.ids, -np.rint(pairs.similarities * self._scale), pairs.queries)
            )
        )
        ranks = _ragged_indices(np.bincount(pairs.queries))[1]
        self._parts, self._n_waiting, kth = (
            [pairs.take(ranks < self._k)],
            0,
            pairs.take(ranks == self._k - 1),
        )
        self._bars[kth.queries], self._last_ids[kth.queries] = (
            np.rint(kth.similarities * self._scale),
            kth.ids,
        )
        self._unsettled = np.flatnonzero(self._bars <= 0)
        # While a zero can enter the top k, keep negative pairs, or they would be mistaken for pairs with no shared term.
        self.floors[:] = np.where(
            self._bars > 0, (self._bars - 1) / self._scale, -np.inf
        )
        return self._parts[0]

    def _gets_on(
        self, queries: np.ndarray, scores: np.ndarray | int, ids: np.ndarray | int
    ) -> np.ndarray:
        thresholds = self._bars[queries]
        return (scores > thresholds) | (
            (scores == thresholds) & (ids < self._last_ids[queries])
        )


class PostingLists:
    """Inverted index from each term to the queries that contain it and its weight in each."""

    def __init__(self, vectors: pa.StructArray):
        queries, terms, weights = normalise_sparse_entries(vectors)
        term_order = np.argsort(terms, kind="stable")
        self.n_queries = len(vectors)
        self._terms = terms[term_order]
        self._queries = queries[term_order]
        self._weights = weights[term_order]

    def cosines(
        self, vectors: pa.StructArray, lower_bounds: np.ndarray | None = None
    ) -> Iterator[tuple[range, Matches]]:
        """Yield consecutive row ranges, each with the cosine similarities of its pairs that share a term.

        Row positions are used as IDs. Pairs below their query's lower bound are omitted. The caller may raise
        ``lower_bounds`` in place between ranges.
        """
        rows, terms, weights = normalise_sparse_entries(vectors)
        unique_terms, term_indices = np.unique(terms, return_inverse=True)
        starts, ends = (
            np.searchsorted(self._terms, unique_terms, side)[term_indices]
            for side in ("left", "right")
        )
        lengths = ends - starts
        max_chunk_rows = max(PAIRS_AT_ONCE // self.n_queries, 1)
        product_buckets = (
            np.cumsum(np.bincount(rows, lengths, len(vectors))) // PRODUCTS_AT_ONCE
        )
        chunk_ids = product_buckets + np.arange(len(vectors)) // max_chunk_rows
        sums = np.zeros(max_chunk_rows * self.n_queries)
        for start_row, end_row in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(vectors)]
        ):
            entry_slice = slice(*np.searchsorted(rows, [start_row, end_row]))
            sizes = lengths[entry_slice]
            postings = (ends[entry_slice] - sizes.cumsum()).repeat(sizes)
            postings += np.arange(len(postings))
            queries = self._queries[postings]
            pair_indices = ((rows[entry_slice] - start_row) * self.n_queries).repeat(
                sizes
            ) + queries
            np.add.at(
                sums,
                pair_indices,
                weights[entry_slice].repeat(sizes) * self._weights[postings],
            )
            pairs = np.sort(
                pair_indices
                if lower_bounds is None
                else pair_indices[sums[pair_indices] >= lower_bounds[queries]]
            )
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            matches = Matches(
                pairs % self.n_queries, start_row + pairs // self.n_queries, sums[pairs]
            )
            sums[pair_indices] = 0
            yield range(start_row, end_row), matches

    def best_matches(
        self, corpus: Iterable[pa.RecordBatch], k: int, scale: float
    ) -> Matches:
        """Return each query's top ``k`` corpus rows, ranked by rounded ``similarity * scale``, then by lowest ID."""
        top_k = TopKMatches(self.n_queries, k, scale)
        for batch in (batch.sort_by("id") for batch in corpus if batch.num_rows):
            ids = batch["id"].to_numpy()
            for rows, candidates in self.cosines(batch["vector"], top_k.floors):
                if len(eligible_queries := top_k.with_room_for_zero(ids[rows[0]])):
                    candidates = _concat_matches(
                        candidates,
                        self._unshared(candidates, rows, eligible_queries, k),
                    )
                top_k.offer(candidates._replace(ids=ids[candidates.ids]))
        return top_k.ranked()

    def _unshared(
        self, matches: Matches, rows: range, queries: np.ndarray, k: int
    ) -> Matches:
        """Return the first ``k`` rows that share no term with each query. ``queries`` must be in ascending order."""
        positions = np.searchsorted(queries, matches.queries) % len(queries)
        is_requested = queries[positions] == matches.queries
        is_zero = np.ones((len(queries), len(rows)), bool)
        is_zero[positions[is_requested], matches.ids[is_requested] - rows[0]] = False
        positions, offsets = np.nonzero(is_zero & (is_zero.cumsum(axis=1) <= k))
        return Matches(queries[positions], rows[0] + offsets, np.zeros(len(positions)))


def normalise_sparse_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, term and weight of every stored entry, with each non-zero row L2-normalised."""
    terms = pc.struct_field(vectors, "indices")
    weights = pc.struct_field(vectors, "values").flatten().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), pc.list_value_length(terms).to_numpy())
    norms = np.sqrt(np.bincount(rows, weights**2, len(vectors)))
    return (
        rows,
        terms.flatten().to_numpy(),
        weights / np.where(norms == 0, 1.0, norms)[rows],
    )


def _ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and within-list offset of each element in a ragged array with these list lengths."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - (np.cumsum(lengths) - lengths)[list_indices],
    )


def _concat_matches(*parts: Matches) -> Matches:
    return Matches(*map(np.concatenate, zip(*parts)))
