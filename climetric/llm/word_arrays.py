"""Words of many texts as numpy arrays, for work inside Arrow batches.

A word is a run of characters other than the space and U+0009 to U+000D. All
functions work on the UTF-8 bytes of a whole column at once, so no Python code
runs per word. Hashes are polynomial (Rabin-Karp) hashes modulo 2**64 of random
64-bit letters, finished by a mixing step; they depend on the words alone and
agree between tasks, executors and sessions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step handles; larger batches are cut between texts.
STEP_BYTES = 2_000_000

_SPACES = b"\t\n\v\f\r "
#: A random 64-bit value for every byte.
LETTERS = np.random.Generator(np.random.PCG64(20240607)).integers(
    0, 2**64, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept and doubled as needed."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        room = 1 << max(16, int(size - 1).bit_length())
        table = np.full(room, base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span, from one running sum."""
    size = len(values)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, size), out=sums[1:])
    raw = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, size + 1)[starts]
    return mixed(raw + (ends - starts).astype(np.uint64))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, places, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def steps(texts: pa.Array, limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes; a longer text is alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    begin, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield begin, row
            begin, held = row, 0
        held += int(size)
    if begin < len(sizes):
        yield begin, len(sizes)


@dataclass
class Words:
    """Words of a column of texts.

    ``starts`` and ``ends`` are byte places in ``data``; the words of text i are
    those numbered ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(LETTERS[self.data], self.starts, self.ends)


def words_of(texts: pa.Array) -> Words:
    return pieces_of(texts, _SPACES)


def pieces_of(texts: pa.Array, separators: bytes) -> Words:
    """Like ``words_of``, for texts parted by any of some ASCII characters."""
    data, offsets = utf8(texts)
    parts = np.zeros(256, dtype=bool)
    parts[list(separators)] = True
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(parts[data], out=inside[1:-1])
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = np.unique(offsets[1:-1])
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words inside one text, and its first word."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    total = int(counts.sum())
    begins = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(total)
    return span_hashes(hashes, begins, begins + length), begins


def prefix_hashes(hashes: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
    """A function that gives the hash of the ``length`` words from each of some places on.

    Hashes of one length agree where the words do; the running sum is made only once.
    """
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
        hashes * _power_table(_BASE, len(hashes)), dtype=np.uint64)))
    back = _power_table(_BASE_INVERSE, len(sums))
    return lambda places, length: (sums[places + length] - sums[places]) * back[places]


def kept_text(words: Words, kept: np.ndarray) -> pa.Array:
    """The texts with only the words marked in ``kept``, joined by single spaces."""
    chosen_words, text_of = np.flatnonzero(kept), words.text_of
    # A kept word brings the byte behind it along as a space, but for a text's last one.
    inner = np.append(text_of[chosen_words][1:] == text_of[chosen_words][:-1], False)[:len(chosen_words)]
    data = np.append(words.data, np.uint8(32))
    data[words.ends[chosen_words[inner]]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts[chosen_words]] += 1
    edges[words.ends[chosen_words] + inner] -= 1
    chosen = np.cumsum(edges[:-1], dtype=np.int8) > 0
    offsets = np.concatenate(([0], np.cumsum(chosen)))[words.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(words.first) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data[chosen])])
