"""Elias-Fano encoding of a non-decreasing sequence, with vectorized lookups on the encoded data.

The low bits of each value are bit-packed contiguously. The high bits select a bucket, and a bit
vector stores the bucket sizes in unary: a 0 bit followed by a 1 bit for each value in the bucket.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_HEADER_DTYPE = np.dtype([("count", "<i8"), ("low_bits", "<i8"), ("buckets", "<i8")])


def encode(values: np.ndarray) -> bytes:
    """Encode values between 0 and 2**56 using about 2 + log2(max_value / count) bits each."""
    values = values.astype("<i8")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
    # Two sentinel buckets let a search past the maximum find an empty bucket and its end offset.
    num_buckets = (max_value >> low_bits) + 3
    high = np.zeros(count + num_buckets, bool)
    high[(values >> low_bits) + np.arange(1, count + 1)] = True
    value_bytes = values.view(np.uint8).reshape(count, 8)
    low = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
    header = np.array((count, low_bits, num_buckets), _HEADER_DTYPE)
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (high, low))
    return b"".join([header.tobytes(), *packed, bytes(8)])


class EliasFano:
    """A view of an encoded sequence, for instance in a memory-mapped file.

    Only the high bits are decoded into an index, lazily on first use. The low bits, which make up
    most of the data, are read directly from the buffer.
    """

    def __init__(self, buffer):
        self.count, self._low_bits, self._buckets = np.frombuffer(
            buffer, _HEADER_DTYPE, 1
        )[0].tolist()
        payload = np.frombuffer(buffer, np.uint8, offset=_HEADER_DTYPE.itemsize)
        self._high, low = np.split(payload, [(self.count + self._buckets + 7) // 8])
        self._low_words = np.ndarray(len(low) - 7, "V8", low, strides=(1,))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._bucket_of.take(indices) << self._low_bits | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and a mask of exact matches."""
        buckets = np.minimum(targets >> self._low_bits, self._buckets - 2)
        target_low = targets & (1 << self._low_bits) - 1
        start = self._bucket_starts.take(buckets)
        stop = self._bucket_starts[1:].take(buckets)
        sizes = stop - start
        for power in reversed(range(int(sizes.max(initial=0)).bit_length())):
            active = np.flatnonzero(sizes >= 1 << power)
            steps = (
                self._low(start.take(active) + (1 << power) - 1)
                < target_low.take(active)
            ) << power
            start[active] += steps
            sizes[active] -= steps
        return start, (start < stop) & (self._low(start) == target_low)

    def _low(self, indices: np.ndarray) -> np.ndarray | int:
        if not self._low_bits:
            return 0
        bit_offsets = indices * self._low_bits
        return (
            self._low_words[bit_offsets >> 3].view("<i8") >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )

    @cached_property
    def _bucket_of(self) -> np.ndarray:
        return _count_preceding_zeros(self._high) - 1

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return _count_preceding_zeros(~self._high)


def _count_preceding_zeros(bits: np.ndarray) -> np.ndarray:
    """Return the number of unset bits before each set bit."""
    set_positions = np.flatnonzero(np.unpackbits(bits, bitorder="little").view(bool))
    return set_positions - np.arange(len(set_positions))
