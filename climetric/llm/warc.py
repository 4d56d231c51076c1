"""Web archives: writing pages as WARC files and reading them back in bounded pieces.

Of pages with one payload, a single one becomes a ``response`` record and the others
``revisit`` records that name it. Files are gzipped record by record. They are read as a
table of chunks: one row per record and chunk number, with the digest and length of the
payload up to there, so a record of any size passes through in pieces and its last row
carries the digest of the whole.

Defined cases: a null html is an empty payload; equal rows are records of their own, one
of them the response; a null page_id is smaller than all others; a page without url has no
target in its record; an empty table gives no file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm import shared_files
from climetric.session import materialize, materialize_counted, scratch_path

#: Payload bytes in one chunk row, and in one archive file before the next begins.
CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30
#: Bytes that may wait for one batch of chunk rows.
BATCH_BYTES = 8 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = pa.schema([
    ("record_id", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
    ("refers_to_record", pa.string()), ("url", pa.string()), ("chunk", pa.int32()),
    ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()),
    ("last", pa.bool_())])
_CHUNKS = ("record_id string, page_id long, record_type string, refers_to_record string, url string, "
           "chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean")


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def _record(page_id: int | None, url: str | None, payload: memoryview, digest: str, date: str,
            revisit: bool, row: int | None) -> Iterator[bytes]:
    """A record in gzip pieces. Without ``row`` it is the one that revisits refer to."""
    size = len(_HTTP) + (0 if revisit else len(payload))
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": _record_id(digest) if row is None else _record_id(digest, page_id, row),
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": size}
    if url is not None:
        head["WARC-Target-URI"] = "".join(x if x > " " else f"%{ord(x):02X}" for x in url)
    if page_id is not None:
        head["Page-ID"] = page_id
    if revisit:
        head |= {"WARC-Refers-To": _record_id(digest), "WARC-Profile": _PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    yield packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + _HTTP)
    if not revisit:
        for at in range(0, len(payload), CHUNK_BYTES):
            yield packer.compress(payload[at:at + CHUNK_BYTES])
    yield packer.compress(b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, date: str, folder: str | None = None,
                   revisit_bytes: int = 0) -> DataFrame:
    """Write the pages (page_id, url, html) to archive files; one row per file: path, records.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with the largest
    page_id is the response. ``date`` is the capture time for all records, and ``folder``
    storage that all executors share, by default a fresh one under the checkpoint folder.
    ``pages`` is read twice, and must give the same rows each time.
    """
    target = folder or scratch_path(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html"), F.lit(""))
    numbered = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"),
                            F.sha1(payload.cast("binary")).alias("sha"),
                            F.monotonically_increasing_id().alias("row"))
    # Payloads that occur once need no entry; row numbers only part equal page_ids.
    shared = materialize(
        numbered.where(F.octet_length("html") >= revisit_bytes).groupBy("sha", "page_id")
        .agg(F.max("row").alias("row"), F.count(F.lit(1)).alias("n"))
        .groupBy("sha").agg(F.max(F.struct("page_id", "row", "n")).alias("top"), F.sum("n").alias("records"))
        .where("records > 1").select(F.col("sha").alias("shared"), "top"), "shared-payloads")
    first = F.col("page_id").eqNullSafe(F.col("top.page_id")) & (
        (F.col("top.n") == 1) | (F.col("row") == F.col("top.row")))
    revisit = F.col("shared").isNotNull() & ~first
    small = F.octet_length("html") < revisit_bytes
    roles = numbered.join(shared, F.col("sha") == F.col("shared"), "left").select(
        "page_id", "url", "sha", revisit.alias("revisit"), F.when(revisit | small, F.col("row")).alias("row"),
        F.when(~revisit, F.col("html")).alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, records, done = None, None, 0, []
        for batch in batches:
            for page_id, url, sha, revisit, row, html in zip(*(batch.column(x) for x in (
                    "page_id", "url", "sha", "revisit", "row", "html"))):
                if stream is None:
                    path, stream = shared_files.create(target, ".warc.gz")
                    records = 0
                body = memoryview(html.as_buffer() if html.is_valid else b"")
                digest = base64.b32encode(bytes.fromhex(sha.as_py())).decode()
                for piece in _record(page_id.as_py(), url.as_py(), body, digest, date,
                                     revisit.as_py(), row.as_py()):
                    stream.write(piece)
                records += 1
                if stream.tell() >= FILE_BYTES:
                    stream.close()
                    done.append((path, records))
                    stream = None
        if stream is not None:
            stream.close()
            done.append((path, records))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["path", "records"])

    return materialize_counted(roles.mapInArrow(write, "path string, records long"),
                               "archive-list")[0]


def _head(stream: gzip.GzipFile, path: str) -> dict[str, str] | None:
    """The header fields of the next record, names in lower case; None at the end."""
    while (line := stream.readline()) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"{path}: a record begins with {line[:40]!r}")
    head: dict[str, str] = {}
    name = ""
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        text = line.decode(errors="replace")
        if text[0] in " \t":  # a field that goes on
            head[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.lower()
        head[name] = value.strip()
    return head


def _chunks(path: str) -> Iterator[dict]:
    """The chunk rows of one archive file."""
    with shared_files.reader(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
        while (head := _head(stream, path)) is not None:
            left = int(head["content-length"])
            if head.get("content-type", "").lower().startswith("application/http"):
                # The payload begins behind the empty line that ends the HTTP headers.
                while left > 0 and (line := stream.readline(left)):
                    left -= len(line)
                    if line in (b"\r\n", b"\n"):
                        break
            digest, size, number = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise ValueError(f"{path} ends within a record")
                left -= len(data)
                size += len(data)
                digest.update(data)
                yield {"record_id": head.get("warc-record-id"), "record_type": head.get("warc-type"),
                       "page_id": int(head["page-id"]) if "page-id" in head else None,
                       "refers_to_record": head.get("warc-refers-to"), "url": head.get("warc-target-uri"),
                       "chunk": number, "data": data, "bytes_so_far": size,
                       "digest_so_far": base64.b32encode(digest.digest()).decode(), "last": left == 0}
                number += 1
                if not left:
                    break


def read_archives(files: DataFrame) -> DataFrame:
    """The chunk table of the gzipped archive files listed in the column ``path``.

    Records of every type are read; those that carry an HTTP message give its body.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                for row in _chunks(path):
                    rows.append(row)
                    held += len(row["data"]) + 500
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNK)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, _CHUNKS)


def archived_payloads(chunks: DataFrame) -> DataFrame:
    """One row per record of a chunk table: page_id, payload_bytes, payload_digest, record_type
    and refers_to, the page_id of the response whose payload a revisit shares."""
    ends = materialize(chunks.where("last").drop("data"), "archived-records")
    sources = ends.where("record_type = 'response'").select(
        F.col("record_id").alias("source"), F.col("page_id").alias("source_page"),
        F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"))
    own = ends.where("record_type = 'response'").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", F.lit(None).cast("long").alias("refers_to"))
    return own.union(ends.where("record_type = 'revisit'")
                     .join(sources, F.col("refers_to_record") == F.col("source"))
                     .select("page_id", "payload_bytes", "payload_digest", "record_type",
                             F.col("source_page").alias("refers_to")))
