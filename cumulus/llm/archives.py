"""Writes pages as WARC archives with a two-level capture index, and reads single records back.

Archives hold one gzip member per record, so that any record can be read by its offset. A page whose
content was captured before, under any address, becomes a revisit record without the content.

The index lists captures by reversed host name, so that a site's pages lie together. Its lines are
sorted over all files and compressed in blocks; a directory with the first key of every block tells
by binary search which block to read for a key, and the line found there tells which bytes of which
archive hold the record.

The folder is reached through ``pyarrow.fs``, so it may be a shared mount, HDFS or an object store.

Files are written under new names by every attempt of a task, and the tables that name them are
written once. What a failed attempt leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import json
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 1000
OPEN_FILES = 64
READ_BYTES = 64 << 20


def capture_key(url: str | None) -> str:
    """A URL with its host reversed: ``http://www.a.org/b?c`` becomes ``org,a,www)/b?c``."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def record_bytes(page: dict) -> bytes:
    """The WARC record of a page (id, url, html, digest, refers_to), as one gzip member."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page["id"] is None else f"<urn:page:{page['id']}>",
        "WARC-Target-URI": "".join((page["url"] or "").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "surrogatepass") + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC headers, HTTP headers, payload) of one gzip member."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _table(names: list[str], columns: Iterable) -> pa.RecordBatch:
    """Places of records or directories; all ids among them may be null."""
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n in ("key", "file") else pa.int64()) for n, c in zip(names, columns, strict=True)], names)


def _write_archives(folder: str) -> Callable:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        out, name = None, ""
        try:
            for batch in batches:
                places = []
                for page in (row for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist()):
                    if out is None or out.tell() > ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    member = record_bytes(page)
                    places.append((page["id"], capture_key(page["url"]), name, out.tell(), len(member)))
                    out.write(member)
                if places:
                    yield _table(["id", "key", "file", "start", "length"], zip(*places, strict=True))
        finally:
            if out is not None:
                out.close()

    return write


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record per page into archives in ``folder``; return where each record lies.

    Of pages whose content is equal and has at least ``REVISIT_BYTES`` bytes, the one with the largest
    id holds the content and the others revisit it. Null content is empty, a null address is an empty
    one. Pages need distinct ids to be told apart: of rows that share one, each gets a record of its
    own. Pages with a null id always hold their content, as no other record can refer to them. Other
    columns of ``pages`` are not read.
    """
    data = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id).cast("bigint").alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), F.sha1(data).alias("digest"))
    long = F.octet_length("html") >= REVISIT_BYTES
    copies = rows.filter(long).groupBy(F.col("digest").alias("same")).agg(F.max("id").alias("holder"), F.min("id").alias("other")).filter("holder != other")
    refers = F.when(F.col("holder") != F.col("id"), F.col("holder")).alias("refers_to")
    judged = rows.join(copies, rows["digest"] == copies["same"], "left").select("id", "url", "html", "digest", refers)
    files, root = _open_folder(folder)
    files.create_dir(root, recursive=True)
    return judged.mapInArrow(_write_archives(folder), "id bigint, key string, file string, start bigint, length bigint").checkpoint()


def _write_index(folder: str) -> Callable:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        name, lines, directory, archived = f"{uuid.uuid4().hex}.index.gz", [], [], 0
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        first = next(rows, None)
        if first is None:
            return
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:

            def flush() -> None:
                block = _pack(lines)
                directory.append([*lines[0][:2], out.tell(), len(block)])
                out.write(block)
                lines.clear()

            for row in chain([first], rows):
                # Captures that share key and id stay in one block, where a search finds them all.
                if len(lines) >= BLOCK_LINES and row[:2] != lines[-1][:2]:
                    flush()
                lines.append(row)
                archived += row[4]
            flush()
            at, packed = out.tell(), _pack(directory)
            out.write(packed)
        yield _table(["key", "id", "file", "start", "length", "archived"], [[v] for v in (first[0], first[1], name, at, len(packed), archived)])

    return write


def _pack(lines: list) -> bytes:
    return gzip.compress("".join(json.dumps(line) + "\n" for line in lines).encode(), 6, mtime=0)


def _unpack(data: bytes) -> list[list]:
    return [json.loads(line) for line in gzip.decompress(data).splitlines()]


def write_index(places: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``places``, sorted over all its files, into ``folder``.

    Every index file ends with the directory of its blocks. Returned is one row per index file: the
    key and id it starts with, where its directory lies, and the bytes of the records it lists.
    """
    ordered = places.select("key", "id", "file", "start", "length").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return ordered.mapInArrow(_write_index(folder), "key string, id bigint, file string, start bigint, length bigint, archived bigint").checkpoint()


class _Reader:
    """Range reads from the files of a folder, with the last files kept open."""

    def __init__(self, folder: str):
        self.files, self.root = _open_folder(folder)
        self.open: dict[str, pa.NativeFile] = {}

    def read(self, name: str, start: int, length: int) -> bytes:
        if name not in self.open:
            if len(self.open) >= OPEN_FILES:
                self.open.pop(next(iter(self.open))).close()
            self.open[name] = self.files.open_input_file(f"{self.root}/{name}")
        return self.open[name].read_at(length, start)


def _rank(capture: Iterable) -> tuple:
    """Orders captures (key, id, ...) as the index does, null ids first."""
    key, id, *_ = capture
    return key, id is not None, id or 0


def _read_records(folder: str, top: list[tuple]) -> Callable:
    starts = [_rank(row) for row in top]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(folder)
        index, directory, bounds = -1, [], []
        block, captures = None, {}
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                found = []
                for wanted in zip(*(c.to_pylist() for c in whole.slice(at, 256).columns), strict=True):
                    rank = _rank(wanted)
                    inside = bisect_right(starts, rank) - 1
                    if inside < 0:
                        continue
                    if inside != index:
                        index, directory, block = inside, _unpack(reader.read(*top[inside][2:5])), None
                        bounds = [_rank(line) for line in directory]
                    number = bisect_right(bounds, rank) - 1
                    if number != block:
                        block, captures = number, {}
                        for line in _unpack(reader.read(top[index][2], *directory[number][2:])):
                            captures.setdefault(tuple(line[:2]), []).append(line[2:])
                    found += [_record(wanted[1], reader.read(*place)) for place in captures.get(wanted, ())]
                yield pa.RecordBatch.from_pylist(found, _RECORD)

    return read


_RECORD = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def _record(id: int, member: bytes) -> dict:
    warc, http, payload = parse_record(member)
    revisit = warc["WARC-Type"] == "revisit"
    return {
        "id": id,
        "url": warc["WARC-Target-URI"],
        "record_type": warc["WARC-Type"],
        "payload": None if revisit else payload,
        "payload_bytes": int(http["Content-Length"]),
        "payload_digest": base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "refers_to": int(warc["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">")) if revisit else None,
    }


def read_records(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Look up captures (key, id) in the index and read their records from the archives.

    Returns ``id``, ``url``, ``record_type``, ``payload`` (null for a revisit), ``payload_bytes`` and
    ``payload_digest`` of the whole content, and ``refers_to``. Captures that the index doesn't hold
    are left out. ``index`` is what ``write_index`` returned, a row per index file and so per task
    that wrote one, and goes to every task; directories are read only where their range is wanted.
    Captures are tiny next to their records, so tasks are counted by the archives' bytes: one for every
    ``READ_BYTES``, and at least one per core.
    """
    top = [tuple(row) for row in index.orderBy("key", "id").toLocalIterator()]
    tasks = max(wanted.sparkSession.sparkContext.defaultParallelism, sum(row[5] for row in top) // READ_BYTES)
    ordered = wanted.select("key", "id").distinct().repartitionByRange(tasks, "key", "id").sortWithinPartitions("key", "id")
    return ordered.mapInArrow(_read_records(folder, top), "id bigint, url string, record_type string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint")
