"""Byte-level BPE encoding and decoding with queries over a merge table.

A vocabulary is a file of byte strings with their ranks. Inside each Spark partition,
DuckDB holds it as a table of merges: which two tokens side by side make which third. A
recursive query joins the positions of each word's tokens to it and contracts the leftmost
pair of the lowest rank, over and over, until no pair is left that merges.
Decoding joins ids to the vocabulary and strings their bytes together in order.

Texts are first split into words by the vocabulary's pattern, and each distinct word is
encoded once per Python worker.

Defined cases: a null text is an empty one, with no ids and no bytes; special tokens have
no meaning, so their names are ordinary text; repeated rows and null doc_ids are kept;
columns other than doc_id and text are not read.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from climetric.llm.shared_files import reader
from climetric.llm.token_files import PieceEncoder
from climetric.llm.word_arrays import steps

#: Splits a text into the words that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words up to this many bytes are kept as lists while they are contracted.
SHORT_BYTES = 40
#: Memory that one worker's queries may take before they use the disk.
QUERY_MEMORY = "200MB"

# Every way to cut a token into two others. A result is early when it is itself part of a
# token of lower rank: only then can a merge open the way for a merge that goes before.
MERGES = """
CREATE TABLE merges AS
WITH cuts AS (SELECT token, id, unnest(range(2, length(token)::BIGINT, 2)) AS cut FROM vocabulary),
     parts AS (
  SELECT a.id AS first, b.id AS second, c.id AS merged FROM cuts c
  JOIN vocabulary a ON a.token = c.token[:c.cut] JOIN vocabulary b ON b.token = c.token[c.cut + 1:])
SELECT *, merged IN (SELECT unnest([first, second]) FROM parts WHERE merged < greatest(first, second)) AS early
FROM parts"""

# A word is a list of ids, whose positions are joined to the merges; each turn contracts the
# leftmost pair of the lowest rank in every word. The shortest list is the last one.
ENCODE_SHORT = """
WITH RECURSIVE tokens(word, ids) AS (
  SELECT word, list_transform(range(length(token)::BIGINT // 2),
                              lambda i: single[('0x' || token[2 * i + 1:2 * i + 2])::INTEGER + 1])
  FROM words, (SELECT list(id ORDER BY token) AS single FROM vocabulary WHERE length(token) = 2)
  UNION ALL (
  WITH places AS (SELECT word, ids, unnest(range(1, len(ids))) AS pos FROM tokens
  ), lowest AS (
    SELECT word, any_value(ids) AS ids, min({'merged': merged, 'pos': pos}) AS pair
    FROM places JOIN merges ON first = ids[pos] AND second = ids[pos + 1] GROUP BY word
  )
  SELECT word, ids[:pair.pos - 1] || [pair.merged] || ids[pair.pos + 2:] FROM lowest)
)
SELECT word, arg_min(ids, len(ids)) FROM tokens WHERE word NOT IN (SELECT word FROM words JOIN vocabulary USING (token))
GROUP BY word
UNION ALL SELECT word, [id] FROM words JOIN vocabulary USING (token)"""

# For long words a token is a row of its own, and only the rows that change are written. A
# turn contracts the leftmost pair of the lowest rank, and with it the word's further pairs
# of that rank: they would come next in any case, unless the result is early. Of pairs that
# overlap, it takes every other one.
ENCODE_LONG = """
WITH RECURSIVE tokens(word, pos, id) USING KEY (word, pos) AS (
  SELECT word, pos, v.id
  FROM (SELECT word, token, unnest(range(length(token)::BIGINT // 2)) AS pos FROM words
        WHERE token NOT IN (SELECT token FROM vocabulary)) w
  JOIN vocabulary v ON v.token = w.token[2 * pos + 1:2 * pos + 2]
  UNION (
  WITH held AS (
    SELECT t.word, t.pos, t.id FROM recurring.tokens t
    WHERE t.id IS NOT NULL AND t.word IN (SELECT word FROM tokens)
  ), pairs AS (
    SELECT word, pos, id, lead(pos) OVER w AS next_pos, lead(id) OVER w AS next_id
    FROM held WINDOW w AS (PARTITION BY word ORDER BY pos)
  ), lowest AS (
    SELECT p.word, p.pos, p.next_pos, m.merged, m.early
    FROM pairs p JOIN merges m ON m.first = p.id AND m.second = p.next_id
    QUALIFY m.merged = min(m.merged) OVER (PARTITION BY p.word)
  ), numbered AS (
    SELECT *, row_number() OVER w AS n, lag(next_pos) OVER w IS DISTINCT FROM pos AS opens
    FROM lowest WINDOW w AS (PARTITION BY word ORDER BY pos)
  ), placed AS (
    SELECT *, n - max(n) FILTER (WHERE opens) OVER (PARTITION BY word ORDER BY pos) AS place FROM numbered
  ), chosen AS (SELECT * FROM placed WHERE n = 1 OR (NOT early AND place % 2 = 0))
  SELECT word, pos, merged FROM chosen UNION ALL SELECT word, next_pos, NULL FROM chosen)
)
SELECT word, list(id ORDER BY pos) AS ids FROM tokens WHERE id IS NOT NULL GROUP BY word
UNION ALL SELECT word, [v.id] FROM words JOIN vocabulary v USING (token)"""

DECODE = """
SELECT text, unhex(string_agg(token, '' ORDER BY pos)) AS bytes
FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text"""


class Vocabulary:
    """The tables of a rank file (lines of base64 bytes and rank) in this process."""

    def __init__(self, ranks_file: str) -> None:
        with reader(ranks_file) as stream:
            lines = [x.split() for x in stream.read().splitlines() if x.strip()]
        self._has_merges = False
        self._queries = duckdb.connect(config={"threads": 1, "memory_limit": QUERY_MEMORY})
        vocabulary = pa.table({"token": [base64.b64decode(x).hex().upper() for x, _ in lines],
                               "id": pa.array([int(x) for _, x in lines], pa.int32())})
        self._queries.register("given", vocabulary)
        self._queries.execute("CREATE TABLE vocabulary AS SELECT * FROM given")

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word. The first call makes the table of merges."""
        if not self._has_merges:
            self._queries.execute(MERGES)
            self._has_merges = True
        found: list[list[int]] = [[]] * len(words)
        for query, long in ((ENCODE_SHORT, False), (ENCODE_LONG, True)):
            own = [i for i, x in enumerate(words) if (len(x) > SHORT_BYTES) is long]
            if own:
                self._queries.register("words", pa.table(
                    {"word": pa.array(own, pa.int64()), "token": [words[i].hex().upper() for i in own]}))
                for word, ids in self._queries.execute(query).fetchall():
                    found[word] = ids
        return found

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of each text, given all ids one after another and how many each text has."""
        self._queries.register("ids", pa.table({
            "text": np.repeat(np.arange(len(sizes)), sizes), "pos": np.arange(len(ids)),
            "id": ids.astype(np.int32)}))
        decoded = [b""] * len(sizes)
        for text, data in self._queries.execute(DECODE).fetchall():
            decoded[text] = data
        return decoded


@lru_cache(maxsize=1)
def vocabulary(ranks_file: str) -> Vocabulary:
    """The vocabulary of this Python process, which later tasks use again."""
    return Vocabulary(ranks_file)


class WordEncoder(PieceEncoder):
    """Remembers the ids of pieces of text; new pieces go through the vocabulary's queries."""

    def __init__(self, ranks_file: str, pattern: str) -> None:
        self._vocabulary, self._pattern = vocabulary(ranks_file), regex.compile(pattern)
        self._added = regex.compile(b"(?!)")
        self.dtype = np.dtype("<u4")
        self._forget()

    def _tokenize(self, pieces: list[str]) -> list[list[int]]:
        words = [self._pattern.findall(x) for x in pieces]
        distinct = dict.fromkeys(chain.from_iterable(words))
        ids = dict(zip(distinct, self._vocabulary.encode([x.encode() for x in distinct])))
        return [list(chain.from_iterable(ids[x] for x in piece)) for piece in words]


@lru_cache(maxsize=1)
def word_encoder(ranks_file: str, pattern: str) -> WordEncoder:
    return WordEncoder(ranks_file, pattern)


def encode_texts(documents: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and ``ids``, the text's token ids as little-endian unsigned 32-bit integers.

    ``ranks_file`` must be at the same place on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(ranks_file, pattern)
        for batch in batches:
            for begin, end in steps(batch.column("text")):
                part = batch.slice(begin, end - begin)
                ids, sizes = encoder(part.column("text"))
                yield _binary_column(part.column("doc_id"), "ids", ids.tobytes(), 4 * sizes)

    return documents.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(
        encode, "doc_id long, ids binary")


def _binary_column(doc_ids: pa.Array, name: str, data: bytes, sizes: np.ndarray) -> pa.RecordBatch:
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    values = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([doc_ids, values], names=["doc_id", name])


def decode_texts(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The table with ``decoded``, the bytes that the column ``ids`` stands for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(ranks_file)
        for batch in batches:
            for begin, end in steps(batch.column("ids")):
                part = batch.slice(begin, end - begin)
                rows = [x.as_buffer() for x in part.column("ids")]
                data = own.decode(np.frombuffer(b"".join(rows), "<u4"), np.array([x.size // 4 for x in rows]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(data, pa.binary())], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, "doc_id long, ids binary, decoded binary")
