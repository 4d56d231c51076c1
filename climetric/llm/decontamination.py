"""Benchmark passages inside documents, found in spite of small edits.

An item leaks where a document holds its words with at most ``EDITS`` of them
inserted, deleted or replaced. Every leak is found:

1. An item is cut into one piece more than it may have edits, so a leak holds at least
   one piece unedited. Documents are searched for all pieces.
2. Around a piece the document must keep most pairs of neighbouring words known from the
   benchmark, since every edit touches at most two. Other places are passed over.
3. What is left is compared with the item word by word.

Defined cases: items of fewer than ``EDITED_WORDS`` words leak only word for word, and those
of fewer than ``LEAST_WORDS``, null ones included, match nothing, since any text may hold
them; null and empty texts hold no leak; repeated rows are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm.word_arrays import Words, mixed, runs, span_hashes, steps, words_of

#: Edited words that a leak may have, as a share of the item's words.
EDITS = 0.15
EDITED_WORDS, LEAST_WORDS = 8, 3
#: Items searched for in one pass over the documents.
PASS_ITEMS = 50_000

_LEAKS = "doc_id long, text_hash long, item_id long, begin int, words int, edits int"


def _compare(item: np.ndarray, words: np.ndarray, limit: int, row: np.ndarray) -> np.ndarray:
    """Edits between ``item`` and what ends at each place of ``words``, begun with ``row``
    edits there; only its least value counts when that is above ``limit``."""
    steps_on = np.arange(len(words) + 1)
    for number, word in enumerate(item, 1):
        best = np.minimum(row + 1, np.concatenate(([number], row[:-1] + (words != word))))
        row = np.minimum.accumulate(best - steps_on) + steps_on
        if row.min() > limit:
            break
    return row


def closest_passage(item: np.ndarray, words: np.ndarray, limit: int) -> tuple[int, int, int] | None:
    """Fewest edits between ``item`` and a passage of ``words``, and the first such passage's
    begin and length; None when that takes more than ``limit`` edits."""
    row = _compare(item, words, limit, np.zeros(len(words) + 1, np.int64))
    edits, end = int(row.min()), int(row.argmin())
    if edits > limit:
        return None
    for begin in range(max(0, end - len(item) - edits), end - len(item) + edits + 1):
        passage = words[begin:begin + len(item) + edits]
        row = _compare(item, passage, edits, np.arange(len(passage) + 1))
        if row.min() == edits:
            return edits, begin, int(row.argmin())
    raise AssertionError("a passage that ends here has a begin")


class BenchmarkIndex:
    """Items by the hashes of their pieces; small enough to send to every executor."""

    def __init__(self, item_ids: list[int], texts: list[str]) -> None:
        found = words_of(pa.array(texts, pa.string()))
        self.hashes, self.first, self.item_ids = found.hashes(), found.first, item_ids
        pairs, _ = runs(self.hashes, self.first, 2)
        self.slots = 1 << max(16, int(16 * len(pairs)).bit_length())
        self.known = np.zeros(self.slots, dtype=bool)
        self.known[pairs % np.uint64(self.slots)] = True
        self.counts = found.counts
        self.limits = np.where(self.counts >= EDITED_WORDS, EDITS * self.counts, 0).astype(np.int64)
        lengths = np.where(self.counts >= LEAST_WORDS, self.counts // (self.limits + 1), 0)
        #: Per length of piece: sorted hashes, and the item and place in it of each.
        self.pieces: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == length)
            items = np.repeat(own, self.limits[own] + 1)
            places = np.concatenate([np.arange(x + 1) * length for x in self.limits[own]])
            begins = self.first[items] + places
            keys = span_hashes(self.hashes, begins, begins + length)
            order = np.argsort(keys)
            self.pieces.append((length, keys[order], items[order], places[order]))

    def _places(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Where items can be: rows of text number, item, first word and end, in order."""
        inner = np.ones(len(hashes), dtype=bool)
        inner[words.first[1:][words.first[1:] > 0] - 1] = False
        every = np.arange(len(hashes) - 1)
        pairs = span_hashes(hashes, every, every + 2)
        known = np.concatenate(([0], np.cumsum(
            self.known[pairs % np.uint64(self.slots)] & inner[:-1])))
        text_of, found = words.text_of, [np.zeros((0, 4), np.int64)]
        for length, keys, items, places in self.pieces:
            if length > len(hashes):
                continue
            begins = np.flatnonzero(known[length - 1:] - known[:len(known) - length + 1] == length - 1)
            own = span_hashes(hashes, begins, begins + length)
            low = np.searchsorted(keys, own)
            hits = np.searchsorted(keys, own, "right") - low
            at = np.repeat(begins, hits)
            which = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(len(at))
            item, text, start = items[which], text_of[at], at - places[which]
            limit, count = self.limits[item], self.counts[item]
            begin = np.maximum(start - limit, words.first[text])
            end = np.minimum(start + count + limit, words.first[text + 1])
            kept = known[end - 1] - known[begin] >= count - 1 - 2 * limit
            found.append(np.column_stack((text, item, begin, end))[kept])
        rows = np.concatenate(found)
        return rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]

    def search(self, words: Words) -> list[tuple[int, int, int, int, int]]:
        """Leaks in a column of texts: text number, item, first word, words, edits."""
        hashes = words.hashes()
        if not len(hashes):
            return []
        rows = self._places(words, hashes)
        # Places of one item that overlap are compared as one.
        apart = np.ones(len(rows), dtype=bool)
        apart[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1) | (rows[1:, 2] > rows[:-1, 3])
        opens = np.flatnonzero(apart)
        closes = np.append(opens[1:], len(rows))[:len(opens)] - 1
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for (text, item, begin, _), end in zip(rows[opens].tolist(), rows[closes, 3].tolist()):
            limit = best.get((text, item), (int(self.limits[item]) + 1,))[0] - 1
            if limit < 0:
                continue
            target = self.hashes[self.first[item]:self.first[item + 1]]
            found = closest_passage(target, hashes[begin:end], limit)
            if found:
                edits, start, length = found
                best[text, item] = (edits, begin + start - int(words.first[text]), length)
        return [(text, item, begin, length, edits)
                for (text, item), (edits, begin, length) in sorted(best.items())]


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: doc_id, text_hash, item_id, the first
    word and number of words of the closest passage, and its number of edits."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where(
        "text is not null").toLocalIterator()
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                              F.xxhash64("text").alias("text_hash"), "text")
    leaks = documents.sparkSession.createDataFrame([], _LEAKS)
    while items := list(islice(rows, PASS_ITEMS)):
        leaks = leaks.union(_one_pass(source, BenchmarkIndex(*map(list, zip(*items)))))
    return leaks


def _one_pass(source: DataFrame, index: BenchmarkIndex) -> DataFrame:
    shared = source.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            texts = batch.column("text")
            for begin, end in steps(texts):
                found = items.search(words_of(texts[begin:end]))
                if found:
                    text, item, first, count, edits = map(np.array, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(begin + text)),
                         batch.column("text_hash").take(pa.array(begin + text)),
                         pa.array([items.item_ids[i] for i in item], pa.int64()),
                         *(pa.array(x.astype(np.int32)) for x in (first, count, edits))],
                        names=["doc_id", "text_hash", "item_id", "begin", "words", "edits"])

    return source.mapInArrow(search, _LEAKS)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    leaks = benchmark_leaks(documents, benchmark).select(
        F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct()
    marked = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("own_id"),
                              F.xxhash64("text").alias("own_hash"))
    same = (F.col("own_hash") == F.col("leak_hash")) & F.col("own_id").eqNullSafe(F.col("leak_id"))
    return marked.join(leaks, same, "left_anti").select("document.*")
