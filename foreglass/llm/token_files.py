"""Storage for a corpus as one concatenated array of token ids, with Elias-Fano encoded document boundaries.

A folder holds two Parquet tables, so it is committed atomically and works on any storage that Spark can write to.

``blocks`` splits the array into rows of whole documents, ordered by ``part`` and ``offset``:

- ``ids``: the token ids as little-endian unsigned integers of ``id_bytes`` bytes (2 if the vocabulary fits, else 4);
- ``offset``: the block's token offset within its partition;
- ``boundaries``: the fields of an :class:`EliasFano` encoding of each document's start and the last document's end;
- ``doc_ids``, with their minimum ``first_id`` and maximum ``last_id``, which let lookups skip all other blocks.

``parts`` has one row per partition, with its ``n_tokens`` and its ``start`` offset in the whole array.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from foreglass.llm.batches import binary_column, chunks, list_column
from foreglass.llm.elias_fano import EliasFano
from foreglass.llm.tables import select_id_and_text
from foreglass.llm.token_encoder import TokenEncoder
from foreglass.operators.joins import lookup_join
from foreglass.runtime import get_core_count

BLOCK_SCHEMA = (
    "part int, offset long, n_tokens long, first_id long, last_id long, doc_ids array<long>, id_bytes int, ids binary, "
    "boundaries struct<count: long, low_width: long, low: binary, high: binary, samples: binary>"
)
ENCODE_BATCH_BYTES = 48 << 20

# Bounds the size of the ``parts`` table. At this limit partitions grow instead, which is safe as tasks stream them.
MAX_PARTS = 50_000

# By default Parquet checks sizes only every 100 rows, which is too infrequent for megabyte-sized rows.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a folder of tokenised documents."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        plain_specials: bool = False,
        part_bytes: int = 40 << 20,
        block_bytes: int = 1 << 20,
    ) -> None:
        """Encode each text with a ``tokenizers`` model, append ``end_id`` and write in ascending ``doc_id`` order.

        A null or empty text encodes to just ``end_id``. Null ids sort last, ties are broken by a hash of the text, and
        duplicate rows are preserved. Each task writes about ``part_bytes`` of text, and each block holds about
        ``block_bytes``. The folder must not already contain token files.
        """
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(
            end_id, *TokenEncoder(tokenizer_json).tokenizer.get_vocab().values()
        )
        id_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = TokenEncoder(tokenizer_json, plain_specials)
            offset = 0
            for group in _group_batches_by_size(
                chunks(batches, block_bytes), ENCODE_BATCH_BYTES
            ):
                for chunk, (ids, bounds) in zip(
                    group, encoder.encode([chunk["text"] for chunk in group], id_dtype)
                ):
                    ids = np.insert(ids, bounds[1:], end_id)
                    yield _build_block(
                        chunk, offset, ids, bounds + np.arange(len(bounds))
                    )
                    offset += len(ids)

        docs = select_id_and_text(docs)
        n_bytes = docs.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        n_partitions = min(
            max(math.ceil(n_bytes / part_bytes), get_core_count(self.spark)), MAX_PARTS
        )
        sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
        rows = docs.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        rows = rows.select(
            spark_partition_id().alias("part"),
            "doc_id",
            make_valid_utf8("text").alias("text"),
        )
        rows.mapInArrow(encode_partition, BLOCK_SCHEMA).write.options(
            **PARQUET_WRITE_OPTIONS
        ).parquet(f"{self.folder}/blocks")

        parts = self.blocks().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        parts.withColumn("start", start).write.parquet(f"{self.folder}/parts")

    def blocks(self) -> DataFrame:
        """Read the ``blocks`` table."""
        return self.spark.read.schema(BLOCK_SCHEMA).parquet(f"{self.folder}/blocks")

    def read(self, packed: bool = False) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (the offset in the whole array), ``n_tokens`` and ``ids``.

        ``ids`` includes the end id. It is an array, or a binary value of little-endian 32-bit integers if ``packed``.
        """
        return self._documents(self.blocks(), packed)

    def lookup(self, doc_id: int, packed: bool = False) -> DataFrame:
        """Like :meth:`read` for one id, reading only the blocks that contain it and decoding only its boundaries."""
        blocks = self.blocks().filter(
            (col("first_id") <= doc_id) & (col("last_id") >= doc_id)
        )
        return self._documents(blocks, packed, doc_id)

    def _documents(
        self, blocks: DataFrame, packed: bool, doc_id: int | None = None
    ) -> DataFrame:
        def decode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_struct_array()):
                ids = block["doc_ids"].values
                indices = (
                    range(len(ids))
                    if doc_id is None
                    else np.flatnonzero(pc.equal(ids, doc_id).fill_null(False))
                )
                if len(indices):
                    yield _read_block(
                        block, int(indices[0]), int(indices[-1]) + 1, packed
                    )

        parts = self.spark.read.parquet(f"{self.folder}/parts").select("part", "start")
        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return lookup_join(blocks, parts, ["part"], n_rows=parts.count()).mapInArrow(
            decode_blocks, schema
        )


def _group_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    group, group_bytes = [], 0
    for batch in batches:
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= target_bytes:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _build_block(
    chunk: pa.RecordBatch, offset: int, ids: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    doc_id_range = pc.min_max(chunk["doc_id"])
    encoded_bounds = asdict(EliasFano.encode(bounds))
    return pa.record_batch(
        {
            "part": chunk["part"][:1],
            "offset": [offset],
            "n_tokens": [len(ids)],
            "first_id": pa.repeat(doc_id_range["min"], 1),
            "last_id": pa.repeat(doc_id_range["max"], 1),
            "doc_ids": pa.ListArray.from_arrays([0, chunk.num_rows], chunk["doc_id"]),
            "id_bytes": pa.array([ids.itemsize], pa.int32()),
            "ids": binary_column(ids, np.array([0, ids.nbytes])),
            "boundaries": pa.StructArray.from_arrays(
                [[value] for value in encoded_bounds.values()], list(encoded_bounds)
            ),
        }
    )


def _read_block(
    block: pa.StructScalar, start_row: int, end_row: int, packed: bool
) -> pa.RecordBatch:
    bounds = EliasFano(**block["boundaries"].as_py()).values(start_row, end_row + 1)
    block_tokens = np.frombuffer(block["ids"].as_buffer(), f"<u{block['id_bytes']}")
    ids = block_tokens[bounds[0] : bounds[-1]].astype("<i4")
    relative_bounds = bounds - bounds[0]
    return pa.record_batch(
        {
            "doc_id": block["doc_ids"].values[start_row:end_row],
            "start": block["start"].as_py() + block["offset"].as_py() + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": (
                binary_column(ids, 4 * relative_bounds)
                if packed
                else list_column(ids, relative_bounds)
            ),
        }
    )
