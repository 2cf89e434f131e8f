"""SentencePiece encoding with deterministic BPE-dropout, and lossless decoding.

Dropout exposes a model to many segmentations of the same word. The library samples from a per-thread random generator,
so a retried task would produce different ids. Here the randomness comes from a hash of the seed, document id, position
and piece. Results are reproducible on any cluster, and changing the seed gives new segmentations for another epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from foreglass.llm.batches import (
    binary_column,
    chunks,
    to_buffer_and_offsets,
    list_column,
)
from foreglass.llm.hashing import (
    KeyTable,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    scatter,
)
from foreglass.llm.merge_dropout import TOMBSTONE, MergeQueue, MergeTable, pair_key
from foreglass.llm.tables import select_id_and_text
from foreglass.llm.texts import CHARACTER_START, TextBuffer

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
CHUNK_BYTES = 1 << 18
MAX_ROWS_PER_BATCH = 256
VALIDATION_TEXT = "  Tokenisation,\tof ﬁrst-rate  Ｔexts\nunbelievably 12345 señor 語 \N{SNOWMAN WITHOUT SNOW} "


class SentencePieceModel:
    """A SentencePiece BPE model with byte fallback, a dummy prefix (leading space) and no normalisation.

    Without dropout the ids match the library's, with one exception: U+2581, which the library treats as a space, is
    encoded as bytes so that it survives a round trip.
    """

    def __init__(self, model_file: str):
        processor = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(self.byte_ids)
        }
        self.surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in piece_ids], pa.binary()
        )

        char_to_id = {
            piece: piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self.characters = KeyTable(
            np.array([int.from_bytes(piece.encode(), "little") for piece in char_to_id])
        )
        self.character_ids = np.array([*char_to_id.values(), self.unknown])
        char_bigrams = {
            pair
            for piece in vocab
            for pair in pairwise(piece)
            if char_to_id.keys() >= set(pair)
        }
        self.neighbours = KeyTable(
            np.array(
                [pair_key(vocab[left], vocab[right]) for left, right in char_bigrams]
            )
        )
        merge_rules = {
            pair_key(vocab[piece[:split]], vocab[piece[split:]]): piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.merges = MergeTable(
            merge_rules,
            np.unique(
                [-processor.get_score(i) for i in piece_ids], return_inverse=True
            )[1],
        )

        validation_ids = self.encode(
            pa.array([VALIDATION_TEXT]), np.zeros(1, np.int64), 0.0
        )
        if self.unknown in self.byte_ids or validation_ids.to_pylist() != [
            processor.encode(VALIDATION_TEXT)
        ]:
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback, a leading space and no normaliser"
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as token ids, seeding dropout with its 64-bit key. Null or empty text produces no ids."""
        texts = pc.fill_null(texts.cast(pa.binary()), b"")
        # The newline is only a separator between adjacent texts and is never emitted as a token.
        buffer = TextBuffer(
            pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, b""), b"", b" "), texts, b"\n", b""
            )
        )
        starts = np.flatnonzero(buffer.among(CHARACTER_START))
        widths = np.diff(starts, append=buffer.size)
        offsets = np.searchsorted(starts, buffer.bounds)
        symbols = self.character_ids[self.characters.find(buffer.heads(starts, widths))]
        symbols[offsets[1:] - 1] = TOMBSTONE

        positions = concat_ranges(np.zeros(len(texts), np.int64), np.diff(offsets))
        position_keys = mix64(
            np.repeat(keys.view(np.uint64), np.diff(offsets)) + scatter(positions)
        )
        run_ends = (
            np.flatnonzero(
                self.neighbours.find(pair_key(symbols, np.roll(symbols, -1))) < 0
            )
            + 1
        )
        run_lengths = np.diff(run_ends, prepend=0)
        MergeQueue(self.merges, symbols, position_keys, dropout).work_off(
            run_ends - run_lengths, run_lengths
        )

        token_idx = np.flatnonzero(symbols != TOMBSTONE)
        is_unknown = symbols[token_idx] == self.unknown
        n_ids = np.where(is_unknown, widths[token_idx], 1)
        ids = np.repeat(symbols[token_idx], n_ids).astype(np.int32)
        unknown_idx = token_idx[is_unknown]
        ids[ids == self.unknown] = self.byte_ids[
            buffer.data[concat_ranges(starts[unknown_idx], widths[unknown_idx])]
        ]
        return list_column(
            ids, lengths_to_offsets(n_ids)[np.searchsorted(token_idx, offsets)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists and null, control or unknown ids produce no bytes."""
        buffer, byte_offsets = to_buffer_and_offsets(
            self.surfaces.take(pc.list_flatten(ids))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        decoded = binary_column(buffer, byte_offsets[offsets])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


def encode_documents(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode documents, returning ``doc_id``, ``ids``, ``n_tokens`` and ``lossless`` (a byte-exact round-trip check).

    Each candidate merge is skipped with probability ``dropout``. Null or empty text produces no ids. Duplicate rows get
    identical ids, while the same text under another ``doc_id`` is segmented independently. Requires no shuffle.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    model = SentencePieceModel(model_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CHUNK_BYTES):
            ids = model.encode(chunk["text"], chunk["key"].to_numpy(), dropout)
            lossless = pc.equal(model.decode(ids), chunk["text"])
            n_tokens = pc.list_value_length(ids).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "n_tokens": n_tokens,
                    "lossless": lossless,
                }
            )

    dropout_key = xxhash64(lit(seed), "doc_id").alias("key")
    keyed_docs = select_id_and_text(docs).select(
        "doc_id", dropout_key, col("text").cast("binary")
    )
    return keyed_docs.mapInArrow(
        encode_partition, "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null decodes to empty text; out-of-vocabulary ids raise."""
    model = SentencePieceModel(model_file)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(MAX_ROWS_PER_BATCH):
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}
                )

    decoded = encoded.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode_partition, "doc_id long, text binary"
    )
    return decoded.withColumn("text", col("text").cast("string"))
