"""Elias-Fano encoding of sorted integers, with a select structure for random access."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE_STEP = 256


@dataclass(frozen=True)
class EliasFano:
    """Stores ``count`` ascending values up to ``u`` in about ``2 + log2(u / count)`` bits each.

    The lowest ``low_width`` bits of the values are packed in ``low``. The upper bits of value ``i`` are stored by
    setting bit ``upper_bits + i`` of ``high``. ``samples`` holds the 32-bit position of every 256th set bit, so that
    finding the ``i``-th set bit scans the bits of only 256 values, regardless of ``count``.
    """

    count: int
    low_width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode one or more non-negative integers in ascending order. Duplicates are allowed."""
        values = np.asarray(values, np.int64)
        if not len(values) or (np.diff(values, prepend=0) < 0).any():
            raise ValueError(
                "Expected one or more non-negative values in ascending order"
            )
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(low_width) & 1).astype(bool)
        set_positions = (values >> low_width) + np.arange(len(values))
        high = np.zeros(set_positions[-1] + 1, bool)
        high[set_positions] = True
        return cls(
            len(values),
            low_width,
            _pack_bits(low),
            _pack_bits(high),
            set_positions[::SAMPLE_STEP].astype("<u4").tobytes(),
        )

    def values(self, start: int, end: int) -> np.ndarray:
        """Decode the values at indices ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start < end <= self.count:
            raise IndexError(f"No values {start} to {end} among {self.count}")
        low = _unpack_bits(
            self.low, start * self.low_width, end * self.low_width
        ).reshape(end - start, self.low_width)
        upper_bits = self._select(start, end) - np.arange(start, end)
        return upper_bits << self.low_width | low @ (1 << np.arange(self.low_width))

    def _select(self, start: int, end: int) -> np.ndarray:
        """Return the positions of set bits with rank in ``[start, end)``, scanning only between enclosing samples."""
        samples = np.frombuffer(self.samples, "<u4")
        start_sample = start // SAMPLE_STEP
        end_sample = -(-end // SAMPLE_STEP)
        start_bit = int(samples[start_sample])
        stop_bit = (
            int(samples[end_sample])
            if end_sample < len(samples)
            else 8 * len(self.high)
        )
        set_positions = start_bit + np.flatnonzero(
            _unpack_bits(self.high, start_bit, stop_bit)
        )
        return set_positions[start % SAMPLE_STEP :][: end - start]


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits, bitorder="little").tobytes()


def _unpack_bits(packed: bytes, start: int, stop: int) -> np.ndarray:
    byte_slice = np.frombuffer(packed, np.uint8)[start // 8 : -(-stop // 8)]
    return np.unpackbits(byte_slice, bitorder="little")[start % 8 :][: stop - start]
