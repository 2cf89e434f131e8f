"""A self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Collapse identical texts into one *node*, so a group of exact duplicates costs the same as one document.
2. Shuffle nodes by band hash. The minimum node id in a bucket with several nodes is its *leader*.
3. Merge oversized buckets that share many nodes into a *dense group* (the ``crowd`` column). Its internal links are
   found by diffing texts against a template (see :mod:`foreglass.llm.crowds`), which avoids enumerating all pairs.
4. For the remaining pairs, group buckets with the same leader into a *cell*. Near duplicates share most bands but have
   few distinct leaders, so each text is shuffled to a few cells rather than once per band.
5. Split cells into bounded *tiles*. Each tile verifies its candidates on their full n-gram sets and emits one row per
   node: a link count and a spanning forest edge. Pairs are never materialised as rows.
6. The connected components of those edges are the duplicate classes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from foreglass.llm.batches import make_text_udf
from foreglass.llm.components import connected_components
from foreglass.llm.crowds import DenseGroupJoin, Store, effective_row_bytes
from foreglass.llm.ngram_sets import LINK_SCHEMA, band_hashes, verify_tile
from foreglass.llm.tables import (
    digest,
    id_sort_key,
    select_id_and_text,
    filter_by_keys,
    replicate_per_salt,
    row_salt,
    salt,
    salt_bitmask,
)
from foreglass.runtime import scratch_tables, materialise_as_parquet

# An oversized bucket joins the dense group of a larger one that is the home bucket of at least this fraction of its nodes.
MIN_JOIN_FRACTION = 1 / 64


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of word ``n``-grams have a Jaccard similarity of at least ``threshold``.

    Text is lower-cased and split on ASCII whitespace. A text with fewer than ``n`` words is a single n-gram, so null and
    blank texts are all duplicates of each other. There are no false positives. A pair exactly at the threshold is found
    with probability ``recall``, which rises for more similar pairs. A signature has at most ``max_hashes`` values.

    A bucket with more than ``crowd_rows`` nodes is oversized, and each side of a tile holds about ``tile_rows`` texts or
    ``tile_bytes`` bytes. These settings only bound the work and never drop links.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    crowd_rows: int = 256
    tile_rows: int = 512
    tile_bytes: int = 4 << 20
    seed: int = 0

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that meet the recall to minimise false candidates."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows_per_band
            if (1 - match_prob) ** (
                self.max_hashes // rows_per_band
            ) <= 1 - self.recall:
                return (
                    1
                    if match_prob == 1
                    else math.ceil(math.log1p(-self.recall) / math.log1p(-match_prob))
                ), rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links``, ``is_first`` and the text's ``digest`` for each input row.

        A class is a connected component of linked rows, identified by its minimum id (null if all its ids are null).
        ``n_links`` is the number of other rows similar to this one, including exact duplicates and repeated rows.
        ``is_first`` flags the document whose id is the class id; ties between texts are broken by the lowest digest.
        """
        return self._classes(docs, counted=True)

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the documents, keeping the row with the minimum id in each class and preserving all columns."""
        linked = self._classes(docs, counted=False).filter(col("n_links") > 0)
        duplicate_keys = (
            linked.groupBy("doc_id", "digest", "is_first")
            .count()
            .filter("NOT is_first OR count > 1")
        )
        duplicate_keys = materialise_as_parquet(duplicate_keys, "jaccard-surplus")
        deduplicated = filter_by_keys(docs, duplicate_keys, "anti")
        if (repeated_keys := duplicate_keys.filter("is_first")).isEmpty():
            return deduplicated
        # Rows with the same id and text share a key, so the anti join drops them all. Add one of each back.
        repeats = filter_by_keys(docs, repeated_keys, "semi").select(
            digest().alias("digest"), struct("*").alias("row")
        )
        return deduplicated.union(repeats.dropDuplicates(["digest"]).select("row.*"))

    def _classes(self, docs: DataFrame, counted: bool) -> DataFrame:
        docs = select_id_and_text(docs)
        band_shape = self.banding()
        bucket_udf = make_text_udf(
            lambda texts: band_hashes(texts, self.n, *band_shape, self.seed),
            "array<long>",
        )
        signature = (
            digest().alias("digest"),
            octet_length("text").alias("size"),
            bucket_udf("text").alias("buckets"),
        )
        with scratch_tables(docs.sparkSession, "jaccard-join") as store:
            rows = store(docs.select("doc_id", row_salt(), *signature))
            nodes = store(_build_text_nodes(rows))
            members = store(
                _with_dense_groups_and_texts(store(self._candidates(nodes)), docs)
            )
            tiles = self._tiles(members).groupBy("cell", "left", "right")
            links = tiles.applyInArrow(
                lambda tile: verify_tile(tile, self.n, self.threshold), LINK_SCHEMA
            )
            if not (dense_members := members.filter("crowd >= 0")).isEmpty():
                dense_join = DenseGroupJoin(
                    self.n, self.threshold, self.tile_rows, self.tile_bytes, counted
                )
                links = links.unionByName(dense_join.links(dense_members, store))
            per_text = _assign_duplicate_classes(nodes, store(links), store)
            is_first = col("doc_id").eqNullSafe(col("class_id")) & (
                col("digest") == col("class_digest")
            )
            result = rows.join(
                replicate_per_salt(per_text), ["digest", "salt"]
            ).withColumn("is_first", is_first)
            return materialise_as_parquet(
                result.select("doc_id", "class_id", "n_links", "is_first", "digest"),
                "jaccard-classes",
            )

    def _candidates(self, nodes: DataFrame) -> DataFrame:
        """Return nodes that share a bucket, with their leader per band (a unique negative id for singleton buckets)."""
        entries = nodes.select(
            "node", salt("node"), posexplode("buckets").alias("band", "bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            F.min("node").alias("leader"), count("*").alias("n"), salt_bitmask()
        )
        collisions = entries.join(
            replicate_per_salt(buckets.filter(col("n") > 1)), ["bucket", "salt"]
        )
        per_node = collisions.groupBy("node").agg(
            map_from_entries(collect_list(struct("band", "leader"))).alias("leaders"),
            collect_set(when(col("n") > self.crowd_rows, struct("n", "leader"))).alias(
                "crowded"
            ),
            F.sum("n").alias("typicality"),
        )
        bands = sequence(lit(0), lit(self.banding()[0] - 1))
        leaders = transform(
            bands,
            lambda band: coalesce(
                try_element_at("leaders", band), _singleton_group_id()
            ),
        )
        return (
            nodes.drop("buckets", "salts")
            .join(per_node, "node")
            .withColumn("leaders", leaders)
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Replicate members per tile. A cell's largest dense group gets its own blocks, never paired with each other."""
        entries = members.select(
            "node", "crowd", "size", salt("node"), explode(_cells()).alias("cell")
        )
        row_bytes = effective_row_bytes(col("size"), self.tile_rows, self.tile_bytes)
        group_sizes = entries.groupBy("cell", "crowd").agg(
            F.sum(row_bytes).alias("load"), salt_bitmask()
        )
        cells = group_sizes.groupBy("cell").agg(
            F.max(struct("load", "crowd"))["crowd"].alias("largest"),
            ceil(F.max("load") / self.tile_bytes).alias("n_inner"),
            ceil((F.sum("load") - F.max("load")) / self.tile_bytes).alias("n_outer"),
            (F.sum("load") <= self.tile_bytes).alias("is_one_block"),
            bit_or("salts").alias("salts"),
        )
        n_inner = col("n_inner")
        n_outer = col("n_outer")
        row_hash = xxhash64("node", "cell")
        is_one_block = col("is_one_block")
        is_inner = col("crowd") == col("largest")
        block = (
            when(is_one_block, 0)
            .when(is_inner, n_outer + pmod(row_hash, n_inner))
            .otherwise(pmod(row_hash, n_outer))
        )
        n_partners = (
            when(is_one_block, 1).when(is_inner, n_outer).otherwise(n_outer + n_inner)
        )
        return (
            entries.join(
                replicate_per_salt(cells.filter(n_outer > 0)), ["cell", "salt"]
            )
            .select(
                "*",
                block.alias("block"),
                explode(sequence(lit(0), n_partners - 1)).alias("other"),
            )
            .withColumns(
                {"left": least("block", "other"), "right": greatest("block", "other")}
            )
            .join(members.select("node", "copies", "leaders", "text"), "node")
            .select(
                "cell",
                "left",
                "right",
                "block",
                "node",
                "copies",
                "crowd",
                "leaders",
                "text",
            )
        )


def _singleton_group_id() -> Column:
    return -1 - col("node")


def _cells() -> Column:
    return array_distinct(F.filter("leaders", lambda leader: leader >= 0))


def _build_text_nodes(rows: DataFrame) -> DataFrame:
    """Return one row per distinct text with a generated ``node`` id. Materialise the result before using the ids."""
    texts = rows.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("size").alias("size"),
        first("buckets").alias("buckets"),
        salt_bitmask(),
    )
    return texts.withColumn("node", monotonically_increasing_id())


def _with_dense_groups(candidates: DataFrame) -> DataFrame:
    """Add ``crowd``: the dense group of the node's ``home`` (its largest oversized bucket), or a unique negative id."""
    sparse_nodes = candidates.filter(size("crowded") == 0).withColumn(
        "crowd", _singleton_group_id()
    )
    dense_nodes = candidates.filter(size("crowded") > 0).select(
        "*", array_max("crowded").alias("home"), salt("node")
    )
    overlaps = dense_nodes.select(
        "home", "salt", explode("crowded").alias("bucket")
    ).groupBy("bucket", "home")
    merge_target = F.max(
        when(col("n_nodes") >= MIN_JOIN_FRACTION * col("bucket.n"), col("home"))
    )
    groups = overlaps.agg(count("*").alias("n_nodes"), salt_bitmask()).groupBy("bucket")
    groups = groups.agg(
        coalesce(merge_target, "bucket")["leader"].alias("crowd"),
        bit_or("salts").alias("salts"),
    )
    assigned = dense_nodes.join(
        replicate_per_salt(groups.withColumnRenamed("bucket", "home")), ["home", "salt"]
    )
    return sparse_nodes.unionByName(assigned.drop("home", "salt")).drop("crowded")


def _with_dense_groups_and_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    texts = (
        filter_by_keys(docs, candidates, "semi")
        .select(digest().alias("digest"), "text")
        .dropDuplicates(["digest"])
    )
    return (
        _with_dense_groups(candidates)
        .join(texts, "digest")
        .withColumn("text", make_valid_utf8("text"))
    )


def _assign_duplicate_classes(
    nodes: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Return the class id, class digest and per-row link count for each distinct text."""
    roots = connected_components(links.select("node", "root"), store)
    node_stats = links.drop("root").unionByName(roots, allowMissingColumns=True)
    linked = node_stats.groupBy("node").agg(
        F.min("root").alias("root"), F.sum("n_links").alias("near")
    )
    members = store(
        nodes.drop("buckets")
        .join(linked, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    class_key = struct(id_sort_key(), "digest", "doc_id")
    unmatched = members.filter(col("near").isNull()).withColumns(
        {"name": class_key, "near": lit(0)}
    )
    matched = members.filter(col("near").isNotNull()).select("*", salt("node"))
    class_keys = matched.groupBy("root").agg(
        F.min(class_key).alias("name"), salt_bitmask()
    )
    return unmatched.unionByName(
        matched.join(replicate_per_salt(class_keys), ["root", "salt"]).drop("salt")
    ).select(
        "digest",
        "salts",
        col("name.doc_id").alias("class_id"),
        col("name.digest").alias("class_digest"),
        (col("near") + col("copies") - 1).alias("n_links"),
    )
