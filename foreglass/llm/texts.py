"""Vectorised word splitting and hashing over a batch of texts stored in one contiguous byte buffer."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreglass.llm.batches import to_buffer_and_offsets
from foreglass.llm.hashing import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    scatter,
)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a 256-entry lookup table from a set of byte values, for use with :meth:`TextBuffer.among`."""
    members = set(members)
    return bytes(value in members for value in range(256))


NOT_WHITESPACE = byte_class(set(range(256)) - set(string.whitespace.encode()))
ALPHANUMERIC = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
CHARACTER_START = byte_class([*range(0x80), *range(0xC0, 0x100)])

# Non-ASCII spaces and punctuation from the Latin-1, General Punctuation and CJK blocks.
WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Scripts written without spaces, full-width punctuation, and their UTF-8 lead bytes.
IDEOGRAPHS = r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
UNSPACED_SCRIPT_PATTERN = rf"([{IDEOGRAPHS}\p{{Hiragana}}\p{{Katakana}}\p{{Thai}}\p{{Lao}}\p{{Khmer}}\p{{Myanmar}}])"
FULL_WIDTH_PUNCTUATION = r"[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
UNSPACED_LEAD_BYTES = byte_class([0xE0, 0xE1, *range(0xE3, 0xF1)])


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a :class:`TextBuffer`. The spans of text ``i`` are at indices ``bounds[i] : bounds[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return segment_ids(self.counts)


class TextBuffer:
    """Concatenated texts, where text ``i`` is ``data[bounds[i] : bounds[i + 1]]``. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        content, self.bounds = to_buffer_and_offsets(texts)
        self.size = len(content)
        self._padded = b"".join([content, bytes(8)])
        self.data = np.frombuffer(self._padded, np.uint8, self.size)
        # Overlapping uint64 view of the eight bytes starting at each offset.
        self.octets = np.ndarray(self.size + 1, "<u8", self._padded, strides=1)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self._padded.translate(table), np.uint8, self.size)

    def among(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return self.translated(class_table).view(bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a :func:`byte_class`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.among(class_table)), self.bounds)
        )

    def runs(self, class_table: bytes) -> Spans:
        """Find the maximal runs of bytes in a :func:`byte_class`, such as words or lines, within each text."""
        in_class = self.among(class_table)
        continues_run = np.zeros(self.size + 1, bool)
        continues_run[1:-1] = in_class[1:] & in_class[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(in_class & ~continues_run[:-1])
        lengths = np.flatnonzero(in_class & ~continues_run[1:]) + 1 - starts
        return Spans(
            starts,
            lengths,
            self._hashes(starts, lengths),
            np.searchsorted(starts, self.bounds),
        )

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight leading bytes of each range into one integer."""
        return self.octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = self.heads(starts, lengths) + scatter(lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        spans = np.repeat(long_spans, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_chunks)
        tail_hashes = mix64(
            self.heads(starts[spans] + offsets, lengths[spans] - offsets)
            + scatter(offsets)
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(hashes)


def normalise_texts(texts: pa.Array) -> TextBuffer:
    """Lowercase texts and replace ``WIDE_PUNCTUATION`` with spaces, so runs of ``ALPHANUMERIC`` are bare words."""
    return TextBuffer(
        pc.replace_substring_regex(pc.utf8_lower(texts), WIDE_PUNCTUATION, " ")
    )


def normalise_and_segment_texts(texts: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """Apply :func:`normalise_texts`, treating each character of a script written without spaces as its own word."""
    normalised = normalise_texts(texts)
    if not normalised.among(UNSPACED_LEAD_BYTES).any():
        return normalised
    segmented = pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \1 ")
    return normalise_texts(
        pc.replace_substring_regex(segmented, FULL_WIDTH_PUNCTUATION, " ")
    )


def ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, first-word indices and per-text offsets of the word n-grams within each text."""
    n_candidates = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:n_candidates].copy()
    for step in range(1, n):
        ngram_hashes *= np.uint64(GOLDEN_GAMMA)
        ngram_hashes += hashes[step : step + n_candidates]
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    return mix64(ngram_hashes[starts]), starts, lengths_to_offsets(counts)
