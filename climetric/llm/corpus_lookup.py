"""Looking up hashes of a whole corpus from blocks of its documents.

Some questions about a document need all others: does this run of words occur
elsewhere, how often does that pair occur. Here documents form blocks of a few
megabytes. Each block sends its distinct hashes, sorted and packed, to the shares of
the hash space; a share answers all hashes that any block sent it, and each block gets
its answers back in the order in which it sent them. A hash that occurs in a third of
all documents costs one entry per block, and one row carries thousands of hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.session import materialize

#: Text bytes in a block, and hashes answered in one group, on average.
BLOCK_BYTES = 4_000_000
SHARE_HASHES = 1_000_000
#: Ids are sorted in ranges of about so many blocks, and in so many ranges at most.
RANGE_BLOCKS, MOST_RANGES = 8, 10_000
SENT = "kind int, share int, block int, hashes binary, counts binary"
_ANSWERED = "kind int, share int, block int, answers binary"


def pack(values: np.ndarray) -> bytes:
    """Integers as planes of bytes, so that Spark's compression drops the empty ones."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def shares_for(text_bytes: int, kinds: int = 1) -> int:
    """Shares of the hash space for a corpus of this size; a word takes about six bytes."""
    return max(1, text_bytes * kinds // 6 // SHARE_HASHES)


def block_starts(documents: DataFrame) -> tuple[np.ndarray, int]:
    """The least doc_id of every block, ascending, and the corpus's size in bytes.

    Blocks are cut where the texts before them, by ascending doc_id, fill another
    ``BLOCK_BYTES``; so ids may lie in any pattern, and a block is at most one text longer.
    Only ids and sizes are sorted, and the starts take 8 bytes for every block.
    """
    sizes = materialize(documents.select(
        _place(documents["doc_id"]).alias("place"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")), "text-sizes")
    size = sizes.agg(F.sum("size")).first()[0] or 0
    ranges = min(MOST_RANGES, 1 + size // BLOCK_BYTES // RANGE_BLOCKS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = 0, -1
        for batch in batches:
            ends = held + np.cumsum(batch.column("size").to_numpy())
            block = (ends - batch.column("size").to_numpy()) // BLOCK_BYTES
            opens = np.diff(block, prepend=last) > 0
            if len(block):
                held, last = ends[-1], block[-1]
            yield batch.select(["place"]).filter(pa.array(opens))

    found = sizes.repartitionByRange(ranges, "place").sortWithinPartitions("place").mapInArrow(cut, "place long")
    return np.unique(found.toArrow()["place"].to_numpy()), size


def _place(doc_id: Column) -> Column:
    """Where a document stands in ascending order; null is last."""
    return F.coalesce(doc_id.cast("long"), F.lit(np.iinfo(np.int64).max))


def block_of(doc_id: Column, starts: np.ndarray, before: bool = False) -> Column:
    """Number of the block that holds a doc_id; with ``before``, of the block that holds what
    comes right before that doc_id (-1 for the first one)."""
    side = "left" if before else "right"

    @F.pandas_udf("int")
    def block(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, places.to_numpy(), side) - 1)

    return block(_place(doc_id))


def blocks_by_id(documents: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """The columns with a ``block`` number that rises with doc_id (null last), and the
    corpus's size in bytes. Documents of one doc_id share a block."""
    starts, size = block_starts(documents)
    return documents.select(*columns, block_of(documents["doc_id"], starts).alias("block")), size


def sent(kind: int, block: int, shares: int, hashes: np.ndarray,
         counts: np.ndarray | None = None) -> list[tuple]:
    """Rows that carry a block's sorted distinct hashes to the shares of the hash space."""
    width = np.uint64((2**64 - 1) // shares)
    bounds = np.append(np.searchsorted(hashes, np.arange(shares, dtype=np.uint64) * width), len(hashes))
    rows = []
    for share in np.flatnonzero(np.diff(bounds)):
        own = hashes[bounds[share]:bounds[share + 1]]
        rows.append((kind, int(share), block, pack(np.diff(own, prepend=np.uint64(0))),
                     pack(counts[bounds[share]:bounds[share + 1]]) if counts is not None else None))
    return rows


def sent_table(rows: list[tuple]) -> pa.Table:
    types = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) if rows else [()] * 5
    return pa.table([pa.array(x, t) for x, t in zip(columns, types)],
                    names=["kind", "share", "block", "hashes", "counts"])


def answer(grouped: DataFrame, send: Callable[[pa.Table], pa.Table],
           reply: Callable[[np.ndarray, np.ndarray, np.ndarray | None], np.ndarray]) -> DataFrame:
    """Answers for every block: columns kind, share, block and answers (packed).

    ``send`` turns a block's documents into ``sent_table`` rows; see ``total_up`` for ``reply``.
    """
    return total_up(grouped.groupBy("block").applyInArrow(send, SENT), reply)


def total_up(sent_rows: DataFrame,
             reply: Callable[[np.ndarray, np.ndarray, np.ndarray | None], np.ndarray]) -> DataFrame:
    """Answers to rows that blocks have sent.

    ``reply`` gets the hashes of a share, the block each came from, and their counts, with
    equal hashes side by side in ascending block order, and returns one value each.
    """

    def reply_to_share(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in table["hashes"].to_pylist()]
        sizes = [len(x) for x in parts]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        blocks = np.repeat(table["block"].to_numpy(), sizes)
        counts = None
        if table["counts"].null_count < len(table):
            counts = np.concatenate([unpack(x, np.int32) for x in table["counts"].to_pylist()])[order]
        values = reply(hashes[order], blocks[order], counts)
        replies = np.empty_like(values)
        replies[order] = values
        return pa.table({"kind": table["kind"], "share": table["share"], "block": table["block"],
                         "answers": pa.array([pack(x) for x in np.split(replies, np.cumsum(sizes)[:-1])],
                                             pa.binary())})

    return sent_rows.groupBy("kind", "share").applyInArrow(reply_to_share, _ANSWERED)


def answers_of(table: pa.Table, kind: int, dtype: type) -> np.ndarray:
    """A block's answers of one kind, in the order of its sorted hashes."""
    own = table.filter(pa.compute.equal(table["kind"], kind)).sort_by("share")
    parts = [unpack(x, dtype) for x in own["answers"].to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)
