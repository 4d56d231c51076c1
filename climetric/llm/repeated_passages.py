"""Removing passages that an earlier document already holds.

Every window of ``WINDOW`` consecutive words has a Rabin-Karp hash. The hashes of the
whole corpus are looked up in Spark; a window is repeated when its words also start in a
document with a smaller doc_id. Overlapping repeated windows merge into the longest
spans, and the words in them are removed. Windows are judged on the texts as they came.

Defined cases: a null text has no words; shorter texts have no window and lose nothing;
documents of one doc_id do not count as earlier than each other; a null doc_id is later
than all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climetric.llm.corpus_lookup import answer, answers_of, blocks_by_id, sent, sent_table, shares_for
from climetric.llm.word_arrays import kept_text, runs, words_of

WINDOW = 13
_RESULT = ("doc_id long, n_words long, n_removed long, "
           "removed array<struct<first: long, words: long>>, kept string")
_SPAN = pa.struct([("first", pa.int64()), ("words", pa.int64())])


def _windows(table: pa.Table):
    """A block's words, and its windows: distinct hashes, first place of each, which it is."""
    words = words_of(table["text"])
    found, begins = runs(words.hashes(), words.first, WINDOW)
    hashes, which = np.unique(found, return_inverse=True)
    return words, begins, hashes, which


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, the removed spans (first word and
    number of words) and the kept words, joined by single spaces."""
    source = documents.withColumn("doc_id", documents["doc_id"].cast("long"))
    blocks, size = blocks_by_id(source, "doc_id", "text")
    shares = shares_for(size)

    def send(table: pa.Table) -> pa.Table:
        return sent_table(sent(0, table["block"][0].as_py(), shares, _windows(table)[2]))

    def earlier(hashes: np.ndarray, _blocks: np.ndarray, _counts: None) -> np.ndarray:
        return np.concatenate(([False], hashes[1:] == hashes[:-1])).astype(np.uint8)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, begins, hashes, which = _windows(table)
        elsewhere = answers_of(answers, 0, np.uint8).astype(bool)
        ids = np.asarray(table["doc_id"].fill_null(np.iinfo(np.int64).max))
        owner = ids[words.text_of[begins]]
        first = np.full(len(hashes), np.iinfo(np.int64).max)
        np.minimum.at(first, which, owner)
        repeated = begins[elsewhere[which] | (first[which] < owner)]
        edges = np.zeros(len(words.starts) + 1, np.int32)
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + WINDOW, -1)
        return _without(table["doc_id"], words, np.cumsum(edges[:-1]) > 0)

    replies = answer(blocks, send, earlier)
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(remove, _RESULT)


def _without(doc_ids: pa.ChunkedArray, words, gone: np.ndarray) -> pa.Table:
    text_of = words.text_of
    # Spans of removed words; one ends where its text does.
    begins = np.flatnonzero(gone & np.concatenate(([True], ~gone[:-1] | (text_of[1:] != text_of[:-1])))[:len(gone)])
    stops = np.flatnonzero(gone & np.concatenate((~gone[1:] | (text_of[1:] != text_of[:-1]), [True]))[:len(gone)]) + 1
    spans = pa.StructArray.from_arrays(
        [pa.array(begins - words.first[text_of[begins]]), pa.array(stops - begins)], fields=list(_SPAN))
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(begins, words.first).astype(np.int32)), spans)
    return pa.table({
        "doc_id": doc_ids, "n_words": words.counts,
        "n_removed": np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first]),
        "removed": lists, "kept": kept_text(words, ~gone).cast(pa.string())})
