"""Token files: the ids of many documents in one array, for training loaders.

A file holds the ids of consecutive documents as little-endian integers of two
bytes (four when the vocabulary needs them), then the documents' boundaries and
their doc_ids as Elias-Fano codes, then a fixed footer. Files follow one another
in ascending doc_id order; the table returned by ``write_token_files`` lists them.

Defined cases: a null text is an empty one and holds the end id alone; a null
doc_id comes first; rows with one doc_id are ordered by their text's hash and all
are kept; an empty table gives no file. Columns other than doc_id and text are
not read.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetric.llm import elias_fano, shared_files
from climetric.llm.word_arrays import LETTERS, span_hashes, steps, utf8
from climetric.session import materialize_counted, scratch_path

#: Ids per file, about; a file ends with the document that reaches it.
FILE_IDS = 16_000_000
#: Distinct pieces of text whose ids a Python worker remembers.
REMEMBERED = 1_000_000
#: Ids handed to Spark in one batch when reading.
READ_IDS = 1_000_000

_FOOTER = struct.Struct("<QQQQqQB8s")
_MAGIC = b"TOKENS01"
_FILES = "part int, file int, path string, n_docs long, n_tokens long"
_DOCS = "doc_id long, start long, n_tokens long, ids binary"


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    The tokenizer's pattern never joins characters across certain places: before
    a lone space or around a lone newline between visible characters, and between
    an ASCII letter and a punctuation mark. Texts are cut there, and only pieces
    not met before go through the tokenizer. A text that holds one of the tokenizer's
    added tokens, such as an end mark, is one piece, so the token keeps its own id.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [x.content.encode() for x in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)")
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int64)
        self._ids = np.zeros(1 << 16, self.dtype)
        self._ends = np.zeros(1, np.int64)

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte places where a piece begins."""
        if not len(data):
            return np.zeros(0, np.int64)
        kind = _KINDS[data]
        # After a byte of a longer character it is known to be visible only
        # when the character has two bytes and is a letter of U+00C0 or above.
        visible = kind >= _MARK
        visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        follows = (kind >= _MARK) | (data >= 0xC3) & (data < 0xE0)
        begins = np.zeros(len(data) + 1, dtype=bool)
        lone = visible[:-2] & follows[2:]
        begins[1:-2] |= lone & (data[1:-1] == 32)
        line = lone & (data[1:-1] == 10)
        begins[1:-2] |= line
        begins[2:-1] |= line
        begins[1:-1] |= (kind[:-1] == _LETTER) & (kind[1:] == _MARK)
        begins[offsets] = True
        return np.flatnonzero(begins[:-1])

    def _without_added(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The cuts, less those inside texts that hold an added token."""
        found = [x.start() for x in self._added.finditer(data)]
        if not found:
            return starts
        texts = np.searchsorted(offsets, starts, "right")
        whole = np.isin(texts, np.searchsorted(offsets, found, "right"))
        return starts[~whole | (starts == offsets[texts - 1])]

    def _tokenize(self, pieces: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self, raw: bytes, starts: list[int], ends: list[int]) -> None:
        """Tokenize new pieces and keep their ids behind those of earlier ones."""
        lists = self._tokenize([raw[a:b].decode() for a, b in zip(starts, ends)])
        held = int(self._ends[-1])
        stops = held + np.cumsum([len(x) for x in lists])
        if stops[-1] > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros(int(stops[-1]), self.dtype)))
        self._ids[held:stops[-1]] = list(chain.from_iterable(lists))
        self._ends = np.concatenate((self._ends, stops))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has."""
        data, offsets = utf8(texts)
        starts = self._without_added(data, offsets, self._cuts(data, offsets))
        if not len(starts):
            return np.zeros(0, self.dtype), np.zeros(len(texts), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes, places, which = np.unique(
            span_hashes(LETTERS[data], starts, ends), return_index=True, return_inverse=True)
        if len(self._known) + len(hashes) > max(REMEMBERED, 2 * len(hashes)):
            self._forget()
        slots = np.searchsorted(self._known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        within = slots < len(self._known)
        new[within] = self._known[slots[within]] != hashes[within]
        if new.any():
            self._learn(data.tobytes(), starts[places[new]].tolist(), ends[places[new]].tolist())
            added = np.arange(len(self._ends) - 1 - new.sum(), len(self._ends) - 1)
            self._known = np.insert(self._known, slots[new], hashes[new])
            self._rows = np.insert(self._rows, slots[new], added)
        rows = self._rows[np.searchsorted(self._known, hashes)][which]
        sizes = self._ends[rows + 1] - self._ends[rows]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        ids = self._ids[np.repeat(self._ends[rows] - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, np.diff(upto[np.searchsorted(starts, offsets)])


_OTHER, _MARK, _LETTER = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = _MARK
_KINDS[48:58] = 3
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of this Python process, which later tasks use again."""
    return PieceEncoder(tokenizer_file)


class _TokenFile:
    """One file being written."""

    def __init__(self, folder: str, dtype: np.dtype) -> None:
        self.path, self._stream = shared_files.create(folder, ".tokens")
        self._dtype, self._doc_ids, self._sizes, self.ids = dtype, [], [], 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self._stream.write(ids.tobytes())
        self._doc_ids.append(doc_ids)
        self._sizes.append(sizes)
        self.ids += len(ids)

    def close(self) -> int:
        """Write boundaries, doc_ids and footer; the number of documents."""
        known = pa.chunked_array(self._doc_ids, pa.int64())
        nulls, known = known.null_count, np.asarray(known.drop_null(), np.int64)
        base = int(known[0]) if len(known) else 0
        bounds = elias_fano.encode(np.cumsum(np.concatenate(self._sizes)))
        keys = elias_fano.encode(known.view(np.uint64) - np.int64(base).view(np.uint64))
        self._stream.write(bounds + keys + _FOOTER.pack(
            self.ids, len(bounds), len(keys), nulls, base, len(known) + nulls,
            self._dtype.itemsize, _MAGIC))
        self._stream.close()
        return len(known) + nulls


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int,
                      folder: str | None = None) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write the ids to files.

    ``folder`` must be storage that all executors share; by default it is a fresh
    one under the checkpoint folder. Returns one row per file (path, n_docs,
    n_tokens and the start of its first id among all ids).
    """
    spark = documents.sparkSession
    target = folder or scratch_path(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(tokenizer_file), TaskContext.get().partitionId()
        file, done = None, []
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id")
            for begin, end in steps(texts):
                ids, sizes = encoder(texts[begin:end])
                closed = np.insert(ids, np.cumsum(sizes), end_id)
                file = file or _TokenFile(target, encoder.dtype)
                file.add(doc_ids[begin:end], closed, sizes + 1)
                if file.ids >= FILE_IDS:
                    done.append((part, len(done), file.path, file.close(), file.ids))
                    file = None
        if file:
            done.append((part, len(done), file.path, file.close(), file.ids))
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*done), (
                    pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                names=["part", "file", "path", "n_docs", "n_tokens"])

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    files, _ = materialize_counted(ordered.mapInArrow(write, _FILES), "token-file-list")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, the place of its first id among
    all ids, its number of ids, and the ids as unsigned 32-bit little-endian bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(),
                                   batch.column("start").to_pylist()):
                yield from _documents(path, start)

    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, _DOCS)


def _documents(path: str, start: int) -> Iterator[pa.RecordBatch]:
    with shared_files.random_access(path) as file:
        size = file.size()
        ids, bounds_size, keys_size, nulls, base, _, width, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        tail = file.read_at(bounds_size + keys_size, ids * width)
        ends = elias_fano.Sequence(tail[:bounds_size]).to_numpy().astype(np.int64)
        keys = elias_fano.Sequence(tail[bounds_size:]).to_numpy().view(np.int64) + base
        doc_ids = pa.concat_arrays([pa.nulls(nulls, pa.int64()), pa.array(keys, pa.int64())])
        begins = np.concatenate(([0], ends[:-1]))
        row = 0
        while row < len(ends):
            last = max(row + 1, int(np.searchsorted(ends, begins[row] + READ_IDS, "right")))
            raw = file.read_at(int(ends[last - 1] - begins[row]) * width, int(begins[row]) * width)
            wide = np.frombuffer(raw, f"<u{width}").astype("<u4")
            places = ((np.append(begins[row:last], ends[last - 1]) - begins[row]) * 4).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [doc_ids[row:last], pa.array(begins[row:last] + start),
                 pa.array(ends[row:last] - begins[row:last]),
                 pa.Array.from_buffers(pa.binary(), last - row,
                                       [None, pa.py_buffer(places), pa.py_buffer(wide)])],
                names=["doc_id", "start", "n_tokens", "ids"])
            row = last
