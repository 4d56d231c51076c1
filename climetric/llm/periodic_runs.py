"""Runs: stretches of a text that repeat the same few words at least four times over.

Squares (a passage and its copy right behind it) are caught with blocks of 1, 2, 4, ...
words. As soon as a block of b words is complete, it acts as a catcher: the next words are
compared, window by window of b words, with the block that ended b to 2 b words before.
Where they agree, the text repeats at that distance. Every word so takes part in one
comparison per block size, whatever the text, and what is known of a text never depends on
words still to come. Neighbouring squares of one distance belong to one run, so only the
first is followed to both of its ends.

Defined cases: a null text, or one without words, has no runs and an empty rest; a stretch
counts once, with its smallest period; repeated rows and null doc_ids are kept; columns
other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climetric.llm.word_arrays import Words, kept_text, prefix_hashes, steps, words_of

#: A run repeats its period at least this often and has at least this many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
_RESULT = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
           "collapsed string")
_RUN = [pa.field(x, pa.int64()) for x in ("start", "length", "period")]


def _caught(span, first: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and distance of squares: the first that each run shows its catchers."""
    texts = np.arange(len(counts))
    block = 1
    while len(texts := texts[counts[texts] >= LEAST_REPEATS * block]):
        # Windows of a text that have a whole block of words before them.
        windows = counts[texts] - 2 * block + 1
        text = np.repeat(texts, windows)
        place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + block
        catcher = (place // block - 1) * block
        begin = first[text]
        agree = span(begin + place, block) == span(begin + catcher, block)
        # The same distance one block before is the square caught earlier.
        known = np.zeros(len(agree), bool)
        known[block:] = agree[:-block] & (text[block:] == text[:-block])
        new = np.flatnonzero(agree & ~known)
        yield text[new], catcher[new], (place - catcher)[new]
        block *= 2


def _agreeing(span, one: np.ndarray, other: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from two places on (or back from them), up to ``room``."""
    length = np.zeros(len(one), np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step:
        fits = np.flatnonzero(length + step <= room)
        shift = -length[fits] - step if back else length[fits]
        same = span(one[fits] + shift, step) == span(other[fits] + shift, step)
        length[fits[same]] += step
        step //= 2
    return length


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of all runs, in this order."""
    span, first, counts = prefix_hashes(words.hashes()), words.first, words.counts
    text, place, period = (np.concatenate(x) for x in zip(
        *_caught(span, first, counts), (np.zeros(0, np.int64),) * 3))
    one = first[text] + place
    before = _agreeing(span, one, one + period, place, back=True)
    after = _agreeing(span, one, one + period, counts[text] - place - period, back=False)
    start, length = place - before, before + after + period
    runs = length >= np.maximum(LEAST_REPEATS * period, LEAST_WORDS)
    text, start, length, period = text[runs], start[runs], length[runs], period[runs]
    # A run also repeats at multiples of its period, over the same words.
    order = np.lexsort((period, length, start, text))
    text, start, length, period = text[order], start[order], length[order], period[order]
    again = np.zeros(len(text), bool)
    again[1:] = (text[1:] == text[:-1]) & (start[1:] == start[:-1]) & (length[1:] == length[:-1])
    text, start, length, period = text[~again], start[~again], length[~again], period[~again]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, its runs by start and period, and ``collapsed``,
    the text with only the first period of every run, its words joined by single spaces."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in steps(batch.column("text")):
                part = batch.slice(begin, end - begin)
                words = words_of(part.column("text"))
                text, start, length, period = find_runs(words)
                edges = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(edges, words.first[text] + start + period, 1)
                np.add.at(edges, words.first[text] + start + length, -1)
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=_RUN))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts), runs,
                     kept_text(words, np.cumsum(edges[:-1]) == 0).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return documents.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(collapse, _RESULT)
