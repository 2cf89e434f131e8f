"""A trie shard stored as flat arrays and indexed by a minimal perfect hash of the node digests.

A shard contains complete *pieces*: connected subtrees of the trie, each identified by its root node. Every record has
``node``, ``parent``, ``piece`` and ``depth`` columns, and multiple records may refer to the same node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreglass.llm.hashing import is_run_start
from foreglass.llm.perfect_hash import PerfectHash

DIGEST_TYPE = "struct<high: long, low: long>"
SUBTREE_SUMS = ("n_leaves", "saved_chars")

# is_joint marks boundary nodes, which have children in other pieces. is_open marks boundary nodes and their
# ancestors, whose subtree sums do not yet include those pieces.
NODE_SCHEMA = (
    f"node {DIGEST_TYPE}, parent {DIGEST_TYPE}, piece {DIGEST_TYPE}, depth long, n_chars long, conv_id long, parent_conv_id long, "
    "n_convs long, n_ends long, n_children long, n_leaves long, saved_chars long, is_joint boolean, is_open boolean"
)


class NodeTable:
    """Maps a shard's nodes and their parents to hash slots. The root of a piece has parent slot -1."""

    def __init__(self, records: pa.Table):
        digests = _keys(records["node"])
        parent_digests = _keys(records["parent"])
        sorted_digests = digests[np.lexsort(digests.T)]
        self.hash = PerfectHash(
            sorted_digests[
                is_run_start(sorted_digests[:, 0]) | is_run_start(sorted_digests[:, 1])
            ]
        )
        self.size, self.slots = len(self.hash.keys), self.hash.find(digests)

        conv_order = pc.sort_indices(records["conv_id"]).to_numpy()
        min_ranks = np.full(self.size, len(conv_order))
        np.minimum.at(min_ranks, self.slots[conv_order], np.arange(len(conv_order)))
        first_rows = conv_order[min_ranks]
        self.firsts = records.take(first_rows)
        """The record with the smallest ``conv_id`` for each node, in slot order."""

        for values in (
            parent_digests,
            records["depth"].to_numpy(),
            records["n_chars"].to_numpy(),
        ):
            if not np.array_equal(values[first_rows][self.slots], values):
                raise RuntimeError("Two different prefixes have the same digest")
        is_root = (self.hash.keys == _keys(self.firsts["piece"])).all(axis=1)
        self.parents = np.where(is_root, -1, self.hash.find(parent_digests[first_rows]))

        children = np.flatnonzero(~is_root)
        depths = self.firsts["depth"].to_numpy()[children]
        deepest_first = np.argsort(-depths, kind="stable")
        self._levels = np.split(
            children[deepest_first],
            np.flatnonzero(is_run_start(depths[deepest_first]))[1:],
        )

    def scatter(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by slot (scatter-add), ignoring slot -1."""
        totals = np.zeros(self.size + 1, np.int64)
        np.add.at(totals, slots, values)
        return totals[:-1]

    def accumulate(self, node_values: np.ndarray) -> np.ndarray:
        """Sum ``node_values`` over each node and its descendants in the same piece, in slot order."""
        totals = node_values.astype(np.int64)
        for level in self._levels:
            np.add.at(totals, self.parents[level], totals[level])
        return totals


def count_shard(visits: pa.Table) -> pa.Table:
    """Aggregate a shard's visit records into ``NODE_SCHEMA`` rows.

    Each record counts the conversations that visit a node (``n_convs``) and those that end there (``n_ends``).
    """
    table = NodeTable(visits)
    n_convs, n_ends = (
        table.scatter(table.slots, visits[name].to_numpy())
        for name in ("n_convs", "n_ends")
    )
    is_boundary = n_convs > n_ends + table.scatter(table.parents, n_convs)
    return pa.table(
        {
            **{
                name: table.firsts[name]
                for name in ("node", "parent", "piece", "depth", "n_chars", "conv_id")
            },
            "parent_conv_id": table.firsts["conv_id"].take(
                pa.array(table.parents, mask=table.parents < 0)
            ),
            "n_convs": n_convs,
            "n_ends": n_ends,
            "n_children": table.scatter(table.parents, np.ones_like(n_convs)),
            "n_leaves": table.accumulate(n_ends == n_convs),
            "saved_chars": table.accumulate(
                (n_convs - 1) * table.firsts["n_chars"].to_numpy()
            ),
            "is_joint": is_boundary,
            "is_open": table.accumulate(is_boundary) > 0,
        }
    )


def complete_shard(open_nodes: pa.Table, hanging: pa.Table) -> pa.Table:
    """Return the open ``NODE_SCHEMA`` rows with the totals from their child pieces added.

    ``hanging`` holds the ``n_children`` and subtree sums that child pieces contribute to each boundary ``node``.
    """
    table = NodeTable(open_nodes)
    boundary_slots = table.hash.find(_keys(hanging["node"]))
    nodes = table.firsts
    for name in ("n_children", *SUBTREE_SUMS):
        child_totals = table.scatter(boundary_slots, hanging[name].to_numpy())
        total = nodes[name].to_numpy() + (
            table.accumulate(child_totals) if name in SUBTREE_SUMS else child_totals
        )
        nodes = nodes.set_column(
            nodes.schema.get_field_index(name), name, pa.array(total)
        )
    return nodes


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    halves = [pc.fill_null(half, 0).to_numpy() for half in digests.flatten()]
    return np.column_stack(halves).view(np.uint64)
