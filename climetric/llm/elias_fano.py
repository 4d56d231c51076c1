"""Elias-Fano code of a non-decreasing sequence of integers.

Each value is split: its low bits are stored as they are, its high bits as the
gaps of a bit vector that holds one set bit per value. A sequence of n values
up to u takes about n * (2 + log2(u / n)) bits. The place of every 256th set
bit is kept, so a single value is found without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEAD = struct.Struct("<QQQB")


def encode(values: np.ndarray) -> bytes:
    """Code of non-negative, non-decreasing ``values``."""
    values = np.asarray(values, dtype=np.uint64)
    count = len(values)
    top = int(values[-1]) if count else 0
    low = max(0, (top // count).bit_length() - 1) if count else 0
    places = (values >> np.uint64(low)).astype(np.int64) + np.arange(count)
    size = int(places[-1]) + 1 if count else 0
    high = np.zeros(size, dtype=np.uint8)
    high[places] = 1
    shifts = np.arange(low, dtype=np.uint64)
    lows = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel()
    return b"".join((_HEAD.pack(count, size, top, low),
                     places[::SAMPLE].astype("<u8").tobytes(),
                     np.packbits(high, bitorder="little").tobytes(),
                     np.packbits(lows, bitorder="little").tobytes()))


class Sequence:
    """Reads values out of their code."""

    def __init__(self, code: bytes) -> None:
        self.count, size, self.top, self.low = _HEAD.unpack_from(code)
        at = _HEAD.size
        samples = -(-self.count // SAMPLE)
        self._samples = np.frombuffer(code, "<u8", samples, at)
        at += 8 * samples
        self._high = np.frombuffer(code, np.uint8, -(-size // 8), at)
        at += len(self._high)
        self._lows = np.frombuffer(code, np.uint8, -(-self.count * self.low // 8), at)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        """The value at ``index``: one select on the high bits, one read of the low ones."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        place, rest = int(self._samples[index // SAMPLE]), index % SAMPLE
        byte = place // 8
        seen = -int(np.unpackbits(self._high[byte:byte + 1], bitorder="little")[:place % 8].sum())
        while True:
            bits = np.flatnonzero(np.unpackbits(self._high[byte:byte + 64], bitorder="little"))
            if seen + len(bits) > rest:
                place = byte * 8 + int(bits[rest - seen])
                break
            seen, byte = seen + len(bits), byte + 64
        begin = index * self.low
        window = int.from_bytes(self._lows[begin // 8:(begin + self.low + 7) // 8].tobytes(), "little")
        return (place - index) << self.low | window >> begin % 8 & (1 << self.low) - 1

    def to_numpy(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self.count]
        values = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low)
        if self.low:
            bits = np.unpackbits(self._lows, bitorder="little", count=self.count * self.low)
            weights = np.uint64(1) << np.arange(self.low, dtype=np.uint64)
            values |= bits.reshape(self.count, self.low).astype(np.uint64) @ weights
        return values
