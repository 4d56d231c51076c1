"""Scores of documents under an n-gram model of the rest of the corpus.

Counts of the corpus's n-grams are summed in Spark, split by hash; runs of three words or
more only where both shorter runs inside occur in another document. A word scores
the share of its context's occurrences that it follows; where the whole n-gram occurs in
no other document, the next shorter one counts, times ``BACKOFF`` (stupid backoff). A
document's own occurrences are left out, so text that no other document supports scores
low however often it repeats itself.

Defined cases: a text without words (null, empty) has no score (null) and a sum of 0; a
word that no other document has counts as ``UNSEEN`` occurrences; repeated rows are
documents of their own and support each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm import corpus_lookup
from climetric.llm.corpus_lookup import SENT, answer, answers_of, sent, sent_table, shares_for, total_up
from climetric.llm.word_arrays import runs, words_of
from climetric.session import materialize

ORDER = 3
BACKOFF = 0.4
#: N-grams up to this length are all counted; longer ones only where they may occur elsewhere.
FREE_ORDER = 2
UNSEEN = 0.5
_RESULT = "doc_id long, n_words long, log_score double, score double, backed_off double"


def _in_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """doc_id and text with a ``block`` of about ``BLOCK_BYTES`` of text, dealt by hash, and
    the corpus's size in bytes."""
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, -(-size // corpus_lookup.BLOCK_BYTES))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")), size


def _total(hashes: np.ndarray, _blocks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every hash sent, how often the whole corpus has it."""
    opens = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    sums = np.add.reduceat(counts.astype(np.int64), opens)
    return np.repeat(sums, np.diff(np.append(opens, len(hashes))))


class _Counts:
    """The n-grams of a block's texts, and how often the other texts of the corpus have them.

    An n-gram of three words or more can occur in another document only if both shorter
    ones inside it do; only such n-grams were sent, and all others occur nowhere else.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = words_of(texts)
        self.hashes = self.words.hashes()

    def grams(self, length: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash and first word of the n-grams that may occur elsewhere, and a mark of those.

        ``shorter`` tells for each word how often others have the n-gram of one word less that
        begins there.
        """
        found, begins = runs(self.hashes, self.words.first, length)
        if shorter is None or length <= FREE_ORDER:
            return found, begins, np.ones(len(found), bool)
        return found, begins, (shorter[begins] > 0) & (shorter[begins + 1] > 0)

    def elsewhere(self, length: int, shorter: np.ndarray | None, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """First words of all n-grams, and how often other documents have each."""
        found, begins, sent_ones = self.grams(length, shorter)
        distinct, which = np.unique(found[sent_ones], return_inverse=True)
        own_text = self.words.text_of[begins[sent_ones]] * np.int64(max(1, len(distinct)))
        _, own, times = np.unique(own_text + which, return_inverse=True, return_counts=True)
        seen = np.zeros(len(found), np.int64)
        if len(distinct):
            seen[sent_ones] = answers_of(answers, length, np.int64)[which] - times[own]
        return begins, seen

    def by_word(self, begins: np.ndarray, seen: np.ndarray) -> np.ndarray:
        values = np.zeros(len(self.hashes), np.int64)
        values[begins] = seen
        return values


def _sender(length: int, shares: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sends a block's n-grams of one length, given the counts of the shorter ones."""

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        own, shorter = _Counts(table["text"]), None
        for n in range(FREE_ORDER, length):
            shorter = own.by_word(*own.elsewhere(n, shorter, answers))
        found, _, chosen = own.grams(length, shorter)
        distinct, counts = np.unique(found[chosen], return_counts=True)
        return sent_table(sent(length, table["block"][0].as_py(), shares, distinct, counts.astype(np.int32)))

    return send


def score_documents(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """One row per document: doc_id, n_words, log_score (sum of the words' log10 scores),
    score (their mean) and backed_off (share of words scored by a shorter n-gram)."""
    blocks, size = _in_blocks(documents)
    shares = shares_for(size)

    def send_short(table: pa.Table) -> pa.Table:
        own, block = _Counts(table["text"]), table["block"][0].as_py()
        # The number of all words travels as the count of the n-gram of no words.
        rows = sent(0, block, 1, np.zeros(1, np.uint64), np.array([len(own.hashes)], np.int32))
        for length in range(1, min(order, FREE_ORDER) + 1):
            distinct, counts = np.unique(own.grams(length, None)[0], return_counts=True)
            rows += sent(length, block, shares, distinct, counts.astype(np.int32))
        return sent_table(rows)

    replies = answer(blocks, send_short, _total)
    for length in range(FREE_ORDER + 1, order + 1):
        # What is known so far is stored, since it is read for this length and again for the next.
        known = materialize(replies, "ngram-counts")

        together = blocks.groupBy("block").cogroup(known.groupBy("block"))
        replies = known.union(total_up(together.applyInArrow(_sender(length, shares), SENT), _total))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Counts(table["text"])
        words, size = own.words, len(own.hashes)
        others = np.repeat(answers_of(answers, 0, np.int64)[0] - words.counts, words.counts).astype(float)
        value, shorter, used = np.zeros(size), None, np.zeros(size, np.int64)
        for length in range(1, order + 1):
            begins, seen = own.elsewhere(length, shorter, answers)
            last = begins + length - 1
            if length == 1:
                value = np.maximum(seen, UNSEEN) / np.maximum(others, 1)
            else:
                value *= BACKOFF
                # The context is the n-gram of one word less that begins at the same place.
                fits = seen > 0
                value[last[fits]] = seen[fits] / shorter[begins][fits]
                used[last[fits]] = length
            shorter = own.by_word(begins, seen)
        edges = words.first
        sums = np.diff(np.concatenate(([0.0], np.cumsum(np.log10(value))))[edges])
        backed = np.diff(np.concatenate(([0], np.cumsum(used < order)))[edges])
        n = np.maximum(words.counts, 1)
        none = words.counts == 0
        return pa.table({"doc_id": table["doc_id"], "n_words": words.counts, "log_score": sums,
                         "score": pa.array(sums / n, mask=none),
                         "backed_off": pa.array(backed / n, mask=none)})

    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, _RESULT)
