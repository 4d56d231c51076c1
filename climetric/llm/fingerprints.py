"""Document fingerprints that add up over paragraphs.

Every paragraph (the text between newlines) gives a wide vector of hash values, and a
document's fingerprint is the sum of its paragraphs' vectors, each place modulo a power
of two. So the order of paragraphs does not matter, and a paragraph is put in or taken
out by adding or subtracting its vector, without the rest of the text.

The first places are independent 64-bit hashes of whole paragraphs: they tell whether two
documents hold the same paragraphs, as often. The others count the paragraph's pairs of
neighbouring words, each with a random sign in a random place; from them follows how alike
two documents are.

Defined cases: empty paragraphs add nothing; a null text is an empty one, whose fingerprint
is all zero; a paragraph of one word counts the word; two empty texts are alike in full.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from climetric.llm.word_arrays import LETTERS, mixed, pieces_of, runs, span_hashes, steps, words_of

EXACT_PLACES, COUNT_PLACES = 4, 256
#: Text bytes fingerprinted in one step.
STEP_BYTES = 500_000
_BYTES = 8 * EXACT_PLACES + 4 * COUNT_PLACES


def vectors(texts: pa.Array) -> np.ndarray:
    """Fingerprints of a column of texts as rows of bytes."""
    n = len(texts)
    words, paragraphs = words_of(texts), pieces_of(texts, b"\n")
    whole = span_hashes(LETTERS[paragraphs.data], paragraphs.starts, paragraphs.ends)
    exact = np.zeros((n, EXACT_PLACES), np.uint64)
    for place in range(EXACT_PLACES):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(
            mixed(whole + np.uint64((place + 1) * 0xD1B54A32D192ED03 % 2**64)), dtype=np.uint64)))
        exact[:, place] = np.diff(sums[paragraphs.first])
    hashes = words.hashes()
    first = np.append(np.searchsorted(words.starts, paragraphs.starts), len(hashes))
    pairs, begins = runs(hashes, first, 2)
    single = first[:-1][np.diff(first) == 1]
    features = mixed(np.concatenate((pairs, hashes[single])))
    text_of = words.text_of[np.concatenate((begins, single))]
    signs = (features >> np.uint64(63)).astype(np.int64) * 2 - 1
    counts = np.bincount(text_of * COUNT_PLACES + (features % np.uint64(COUNT_PLACES)).astype(np.int64),
                         weights=signs, minlength=n * COUNT_PLACES)
    return np.hstack((exact.view(np.uint8).reshape(n, -1),
                      counts.astype(np.int64).astype(np.int32).view(np.uint8).reshape(n, -1)))


def to_text(rows: np.ndarray) -> list[str]:
    return [base64.b64encode(x).decode() for x in rows]


def from_text(fingerprints: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The exact places and the counting places of fingerprints."""
    data = np.frombuffer(b"".join(map(base64.b64decode, fingerprints)), np.uint8).reshape(-1, _BYTES)
    cut = 8 * EXACT_PLACES
    return (np.ascontiguousarray(data[:, :cut]).view(np.uint64),
            np.ascontiguousarray(data[:, cut:]).view(np.int32))


def combined(fingerprint: str, other: str, sign: int = 1) -> str:
    """The fingerprint after the paragraphs of another are put in (or, with sign -1, taken out)."""
    exact, counts = from_text([fingerprint, other])
    with np.errstate(over="ignore"):
        parts = (exact[0] + exact[1], counts[0] + counts[1]) if sign > 0 else (
            exact[0] - exact[1], counts[0] - counts[1])
    return base64.b64encode(b"".join(x.tobytes() for x in parts)).decode()


def likeness(one: Sequence[str], other: Sequence[str]) -> np.ndarray:
    """How much of their word pairs two fingerprints share, from 0 to 1; equal ones give 1."""
    exact, counts = from_text(one)
    exact_other, counts_other = from_text(other)
    a, b = counts.astype(float), counts_other.astype(float)
    size = (a * a).sum(1) + (b * b).sum(1)
    alike = np.clip(2 * (a * b).sum(1) / np.maximum(size, 1), 0, 1)
    return np.where((exact == exact_other).all(1), 1.0, alike)


def add_fingerprints(texts: DataFrame, columns: dict[str, str],
                     compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """The table with fingerprints of some text columns, and the likeness of pairs of them.

    ``columns`` maps each text column to the name of its fingerprint; ``compared`` maps the
    name of a likeness to two text columns. New columns replace those of the same name.
    """
    compared = compared or {}
    held = texts.drop(*columns.values(), *compared)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longest = max(columns, key=lambda x: batch.column(x).nbytes)
            for begin, end in steps(batch.column(longest), STEP_BYTES):
                part = batch.slice(begin, end - begin)
                found = {x: to_text(vectors(part.column(x))) for x in columns}
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(found[x], pa.string()) for x in columns),
                     *(pa.array(likeness(found[x], found[y])) for x, y in compared.values())],
                    names=[*part.schema.names, *columns.values(), *compared])

    return held.mapInArrow(add, StructType(
        held.schema.fields + [StructField(x, StringType()) for x in columns.values()]
        + [StructField(x, DoubleType()) for x in compared]))
