"""Exact Jaccard self-join within dense groups: large groups of texts that share MinHash buckets, like templated pages.

A text's *diffs* (``marks``) are the n-grams that it adds to or omits from the template of its group (``crowd``). They
determine its full n-gram set, and two texts differ by exactly the diffs they do not share. For a threshold p / q, with

    excess = (q + p) * diffs - (q - p) * n-grams,

two texts are linked if and only if ``2 * (q + p) * shared diffs >= left excess + right excess``. Hence:

1. Pairs whose excesses sum to zero or less are linked regardless of their diffs. A running sum counts them.
2. A diff that is unique to one text is never shared. Texts that agree in all other diffs and in excess are
   *equivalent*, and are collapsed into one representative.
3. Any other link needs shared diffs. Diffs are ordered rarest first, and a pair is compared at its first shared diff,
   provided both texts have enough diffs remaining from that position (prefix filtering).

Only diffs are shuffled for those comparisons, never texts. The template affects performance, but not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from foreglass.llm.batches import chunks, list_column
from foreglass.llm.hashing import lengths_to_offsets, segment_ids, concat_ranges
from foreglass.llm.ngram_sets import (
    LINK_SCHEMA,
    summarise_links,
    ngram_sets,
    count_overlaps,
    split_tile_blocks,
)
from foreglass.llm.tables import digest, replicate_per_salt, salt, salt_bitmask

Store = Callable[[DataFrame], DataFrame]

# The template is the set of n-grams found in a majority of up to this many typical texts.
TEMPLATE_SAMPLE_SIZE = 15
# Sentinel cell for comparing a whole group at once. Cells derived from diffs are non-negative.
WHOLE_GROUP_CELL = -1
# Two inner texts are known to be in the same cluster, and two outer texts have too few diffs remaining to be linked.
KINDS = ("inner", "middle", "outer")

TEMPLATE_SCHEMA = "crowd long, salts long, template array<long>, centre long, centre_marks array<long>, centre_excess long"
TEMPLATE_DIFF_SCHEMA = "crowd long, node long, copies long, centre long, marks array<long>, excess long, fewest long, is_inner boolean"


@dataclass(frozen=True)
class DenseGroupJoin:
    """Finds every link between two texts in the same dense group.

    If ``counted`` is false, two texts that are both linked to the *centre*, a text close to the template, are not
    compared. The clusters are the same, but ``n_links`` is then only guaranteed to be positive for a linked text.
    """

    n: int
    threshold: float
    tile_rows: int
    tile_bytes: int
    counted: bool = True

    def links(self, members: DataFrame, materialise: Store) -> DataFrame:
        """Return ``LINK_SCHEMA`` rows for distinct texts.

        ``members`` must have the columns ``crowd``, ``node``, ``copies``, ``typicality`` and ``text``.
        """
        template_diffs = materialise(self._marked(members))
        shared_diffs = materialise(_with_shared_diffs(template_diffs))
        representatives = materialise(_collapse_equivalent_nodes(shared_diffs))
        tiles = self._seats(representatives, materialise).join(
            representatives.select("node", "copies", "excess", "marks"), "node"
        )
        verified_links = materialise(
            tiles.groupBy("crowd", "cell", "left", "right").applyInArrow(
                lambda t: self._verify(t), LINK_SCHEMA
            )
        )
        edges = verified_links.withColumn("n_links", lit(0))
        if not self.counted:
            edges = edges.union(
                template_diffs.filter("is_inner").select("node", "centre", lit(1))
            )
        return edges.union(_guaranteed_links(template_diffs)).union(
            self._links_of_twins(shared_diffs, representatives, verified_links)
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def _worth(self) -> int:
        """The amount of excess that one shared diff offsets."""
        return 2 * sum(self._ratio)

    def _against(
        self, ngrams: np.ndarray, template: np.ndarray
    ) -> tuple[np.ndarray, int, int]:
        """Return an n-gram set's diffs, its excess, and the minimum number of diffs it shares with any linked set."""
        (p, q), diffs = self._ratio, np.setxor1d(ngrams, template, assume_unique=True)
        excess = (q + p) * len(diffs) - (q - p) * len(ngrams)
        # A set that shares k diffs has an excess of at least 2pk - (q - p) * len(template).
        return diffs, excess, -(((q - p) * len(template) - excess) // (2 * q))

    def _marked(self, members: DataFrame) -> DataFrame:
        """Diff each text against its group's template and return ``TEMPLATE_DIFF_SCHEMA`` rows."""

        def build_template(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by("node")
            sets = ngram_sets(sample["text"], self.n)
            ngrams, counts = np.unique(np.concatenate(sets), return_counts=True)
            template = ngrams[2 * counts > len(sets)]
            diffs, excesses, _ = zip(
                *(self._against(ngram_set, template) for ngram_set in sets)
            )
            centre = int(np.argmin(excesses))
            row = {
                "crowd": sample["crowd"][:1],
                "salts": [np.bitwise_or.reduce(sample["salts"].to_numpy())],
                "template": _to_list_column([template]),
                "centre": sample["node"].take([centre]),
                "centre_marks": _to_list_column([diffs[centre]]),
                "centre_excess": [excesses[centre]],
            }
            return pa.table(row)

        def compute_diffs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                templates = (
                    template.values.to_numpy() for template in chunk["template"]
                )
                diffs, excess, min_overlap = zip(
                    *map(self._against, ngram_sets(chunk["text"], self.n), templates)
                )
                is_inner = (
                    np.array(excess) <= 0
                    if self.counted
                    else self._is_linked_to_centre(chunk, diffs, excess)
                )
                passthrough_columns = {
                    name: chunk[name] for name in ("crowd", "node", "copies", "centre")
                }
                derived_columns = {
                    "marks": _to_list_column(diffs),
                    "excess": excess,
                    "fewest": min_overlap,
                    "is_inner": is_inner,
                }
                yield pa.record_batch(passthrough_columns | derived_columns)

        members = members.select(
            "crowd", "node", "copies", "typicality", "text", salt("node")
        )
        most_typical = F.max(struct("typicality", "node", "text")).alias("most")
        sample = members.groupBy("crowd", col("salt") % TEMPLATE_SAMPLE_SIZE).agg(
            most_typical, salt_bitmask()
        )
        templates = (
            sample.select("crowd", "salts", "most.*")
            .groupBy("crowd")
            .applyInArrow(build_template, TEMPLATE_SCHEMA)
        )
        return members.join(
            replicate_per_salt(templates), ["crowd", "salt"]
        ).mapInArrow(compute_diffs, TEMPLATE_DIFF_SCHEMA)

    def _is_linked_to_centre(
        self, chunk: pa.RecordBatch, diffs: tuple, excess: tuple
    ) -> np.ndarray:
        pairs = zip(
            diffs,
            (centre_diffs.values.to_numpy() for centre_diffs in chunk["centre_marks"]),
        )
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return (
            self._worth * overlaps
            >= np.array(excess) + chunk["centre_excess"].to_numpy()
        )

    def _entries(self, representatives: DataFrame) -> DataFrame:
        """Return a row per text and cell where it may match, with the ``start`` and ``end`` of its diffs in that cell.

        ``reach`` is the maximum excess that a matching text can have.
        """
        n_diffs = size("cells")
        cells = col("cells")
        starts = col("starts")
        run_starts = F.filter(
            sequence(lit(0), n_diffs - 1),
            lambda pos: ~cells[pos].eqNullSafe(get(cells, pos - 1)),
        )
        runs = transform(
            starts,
            lambda pos, i: _cell_range(
                cells[pos], pos, coalesce(get(starts, i + 1), n_diffs)
            ),
        )
        runs = inline(
            array_append(
                runs, _cell_range(lit(WHOLE_GROUP_CELL).cast("long"), lit(0), n_diffs)
            )
        )
        columns = (
            "crowd",
            "node",
            "excess",
            "fewest",
            "is_inner",
            n_diffs.alias("n_marks"),
            salt("node"),
        )
        remaining = (col("n_marks") - col("start")).cast("long")
        max_match_excess = self._worth * remaining - col("excess")
        kind = (
            when(col("is_inner"), "inner")
            .when(max_match_excess >= col("excess"), "middle")
            .otherwise("outer")
        )
        row_bytes = effective_row_bytes(
            8 * col("n_marks").cast("long"), self.tile_rows, self.tile_bytes
        )
        entries = (
            representatives.withColumn("starts", run_starts)
            .select(*columns, runs)
            .filter(remaining >= col("fewest"))
        )
        return entries.withColumns(
            {"reach": max_match_excess, "kind": kind, "load": row_bytes}
        )

    def _cells(self, entries: DataFrame) -> DataFrame:
        """Return the cells that have pairs to compare, with their number of blocks of each kind.

        If texts share so many diffs that comparing per cell would shuffle more data, the whole group is compared once.
        """
        bytes_per_kind = [
            F.sum(when(col("kind") == kind, col("load")).otherwise(0)) for kind in KINDS
        ]
        inner, middle, outer = (
            ceil(n_bytes / self.tile_bytes) for n_bytes in bytes_per_kind
        )
        replication_factors = middle + outer, inner + middle + outer, inner + middle
        shuffle_bytes = sum(
            n_bytes.cast("double") * n_blocks
            for n_bytes, n_blocks in zip(bytes_per_kind, replication_factors)
        )
        # A tile holds two blocks, so a cell up to that size does not need to be split.
        is_one_block = F.sum("load") <= 2 * self.tile_bytes
        cells = entries.groupBy("crowd", "cell").agg(
            *(
                n_blocks.alias(f"n_{kind}")
                for kind, n_blocks in zip(KINDS, (inner, middle, outer))
            ),
            is_one_block.alias("is_one_block"),
            when(is_one_block, F.sum("load")).otherwise(shuffle_bytes).alias("cost"),
            ((shuffle_bytes > 0) & (count("*") > 1)).alias("has_pairs"),
            salt_bitmask(),
        )
        cells = cells.filter("has_pairs").select("*", salt("cell"))
        is_whole_group = col("cell") == WHOLE_GROUP_CELL
        cost_saving = F.sum(when(is_whole_group, -col("cost")).otherwise(col("cost")))
        strategies = cells.groupBy("crowd").agg(
            (cost_saving > 0).alias("meets_whole"), salt_bitmask()
        )
        return (
            cells.join(replicate_per_salt(strategies), ["crowd", "salt"])
            .filter(is_whole_group == col("meets_whole"))
            .drop("salt")
        )

    def _seats(self, representatives: DataFrame, materialise: Store) -> DataFrame:
        """Assign texts to tiles, returning one row per text and tile."""
        entries = materialise(_filter_candidate_entries(self._entries(representatives)))
        cell_entries = entries.join(
            replicate_per_salt(self._cells(entries)), ["crowd", "cell", "salt"]
        )
        inner, middle, outer = (col(f"n_{kind}") for kind in KINDS)
        block_hash = xxhash64("node", "cell")
        is_inner = col("kind") == "inner"
        is_outer = col("kind") == "outer"
        single_block_case = when(col("is_one_block"), 0)
        block = single_block_case.when(is_inner, pmod(block_hash, inner)).when(
            is_outer, inner + middle + pmod(block_hash, outer)
        )
        first_block = single_block_case.when(is_inner, inner).otherwise(0)
        last_block = single_block_case.when(is_outer, inner + middle - 1).otherwise(
            inner + middle + outer - 1
        )
        return (
            cell_entries.withColumn(
                "block", block.otherwise(inner + pmod(block_hash, middle))
            )
            .withColumn("other", explode(sequence(first_block, last_block)))
            .withColumns(
                {"left": least("block", "other"), "right": greatest("block", "other")}
            )
            .select("crowd", "cell", "left", "right", "block", "node", "start", "end")
        )

    def _verify(self, tile: pa.Table) -> pa.Table:
        """Return the links whose first shared diff is in this tile's cell, excluding guaranteed links."""
        excess, starts, ends = (
            tile[name].to_numpy() for name in ("excess", "start", "end")
        )
        diffs = pc.list_flatten(tile["marks"]).to_numpy()
        lengths = pc.list_value_length(tile["marks"]).to_numpy()
        rows = segment_ids(lengths)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        is_before = positions < starts[rows]
        is_after = positions >= ends[rows]
        left, right = split_tile_blocks(tile)
        prefix_overlap, cell_overlap, suffix_overlap = (
            count_overlaps(diffs[mask], rows[mask], len(tile), left, right)[0]
            for mask in (is_before, ~(is_before | is_after), is_after)
        )
        pair_excess = excess[left, None] + excess[right]
        is_linked = (
            (prefix_overlap == 0)
            & (cell_overlap > 0)
            & (pair_excess > 0)
            & (self._worth * (cell_overlap + suffix_overlap) >= pair_excess)
        )
        return summarise_links(
            tile,
            left,
            right,
            np.triu(is_linked, 1) if tile["left"][0] == tile["right"][0] else is_linked,
        )

    def _links_of_twins(
        self,
        shared_diffs: DataFrame,
        representatives: DataFrame,
        verified_links: DataFrame,
    ) -> DataFrame:
        """Propagate each representative's verified links to its equivalent texts, and add the links among them."""
        are_linked = (2 * col("excess")).between(
            1, self._worth * size("marks").cast("long")
        )
        totals = representatives.join(
            verified_links.groupBy("node").agg(F.sum("n_links").alias("beyond")),
            "node",
            "left",
        ).select(
            "twin_key",
            "salts",
            col("node").alias("root"),
            zeroifnull("beyond").alias("beyond"),
            when(are_linked, col("copies")).alias("among"),
        )
        n_links = col("beyond") + zeroifnull(col("among") - col("copies"))
        node_totals = shared_diffs.join(
            replicate_per_salt(totals), ["twin_key", "salt"]
        )
        return node_totals.select("node", "root", n_links.alias("n_links")).filter(
            "n_links > 0"
        )


def effective_row_bytes(n_bytes: Column, tile_rows: int, tile_bytes: int) -> Column:
    """Clamp a row's size in bytes so that a block holds at least one row and at most about ``tile_rows``."""
    return least(greatest(n_bytes, lit(tile_bytes // tile_rows)), lit(tile_bytes))


def _to_list_column(arrays: list[np.ndarray] | tuple) -> pa.Array:
    return list_column(
        np.concatenate(arrays),
        lengths_to_offsets(np.array([len(array) for array in arrays])),
    )


def _cell_range(cell: Column, start: Column, end: Column) -> Column:
    return struct(cell.alias("cell"), start.alias("start"), end.alias("end"))


def _with_shared_diffs(template_diffs: DataFrame) -> DataFrame:
    """Return the texts with enough shared diffs, with those diffs in ``marks``, rarest first, and their ``cells``.

    Diffs with a similar frequency and the same minimum node map to one cell, so a shared passage is compared only once.
    """
    exploded = template_diffs.select(
        "crowd", "node", salt("node"), explode("marks").alias("mark")
    )
    cell = shiftleft(floor(log2(count("*"))), 56) + shiftrightunsigned(
        xxhash64(F.min("node")), 8
    )
    diff_counts = exploded.groupBy("crowd", "mark").agg(
        count("*").alias("n"), cell.alias("cell"), salt_bitmask()
    )
    shared = exploded.join(
        replicate_per_salt(diff_counts.filter("n > 1")), ["crowd", "mark", "salt"]
    )
    sorted_diffs = shared.groupBy("node").agg(
        sort_array(collect_list(struct("cell", "mark"))).alias("own")
    )
    sorted_diffs = sorted_diffs.select(
        "node", col("own.mark").alias("marks"), col("own.cell").alias("cells")
    )
    equivalence_key = digest(
        to_json(struct("crowd", "excess", "is_inner", "marks"))
    ).alias("twin_key")
    candidates = (
        template_diffs.drop("marks", "centre")
        .join(sorted_diffs, "node")
        .filter(size("marks") >= col("fewest"))
    )
    return candidates.select("*", equivalence_key, salt("node"))


def _collapse_equivalent_nodes(shared_diffs: DataFrame) -> DataFrame:
    """Return one representative per set of equivalent texts, with the minimum ``node`` and the total ``copies``."""
    common_columns = (
        first(name).alias(name)
        for name in ("crowd", "excess", "fewest", "is_inner", "marks", "cells")
    )
    aggregates = (
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        salt_bitmask(),
    )
    return shared_diffs.groupBy("twin_key").agg(*aggregates, *common_columns)


def _filter_candidate_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that may have a match in their cell, other than guaranteed links."""
    bounds = (
        F.min("excess").alias("least"),
        F.max("excess").alias("most"),
        F.max("reach").alias("farthest"),
    )
    cell_bounds = entries.groupBy("crowd", "cell").agg(*bounds, salt_bitmask())
    entries_with_bounds = entries.join(
        replicate_per_salt(cell_bounds), ["crowd", "cell", "salt"]
    )
    return entries_with_bounds.filter(
        "reach >= least AND excess <= farthest AND excess + most > 0"
    ).select(entries.columns)


def _guaranteed_links(template_diffs: DataFrame) -> DataFrame:
    """Return the links of pairs whose excesses sum to zero or less.

    The text with the minimum excess is the root, as it is linked to every text that has such a link. The running sum
    has a row per distinct excess, so its size scales with text length rather than with the number of texts.
    """
    template_diffs = template_diffs.select(
        "crowd", "node", "copies", "excess", salt("node")
    )
    aggregates = (
        F.sum("copies").alias("total"),
        F.min("node").alias("root"),
        salt_bitmask(),
    )
    excess_totals = template_diffs.groupBy("crowd", "excess").agg(*aggregates)
    # Emit two events per excess: one at +excess to add to the running sum, and one at -excess to look it up.
    events = excess_totals.withColumn("sign", explode(F.array(lit(1), lit(-1))))
    running_window = Window.partitionBy("crowd").orderBy(col("sign") * col("excess"))
    is_counted = col("sign") == 1
    n_matches = F.sum(when(is_counted, col("total"))).over(running_window)
    min_excess_node = F.min(when(is_counted, struct("excess", "root"))).over(
        running_window
    )
    running_totals = events.select(
        "crowd",
        "excess",
        "salts",
        "sign",
        n_matches.alias("partners"),
        min_excess_node["root"].alias("root"),
    )
    linked = template_diffs.join(
        replicate_per_salt(running_totals.filter("sign = -1 AND partners > 0")),
        ["crowd", "excess", "salt"],
    )
    return linked.selectExpr(
        "node", "root", "partners - IF(excess <= 0, copies, 0) AS n_links"
    )
