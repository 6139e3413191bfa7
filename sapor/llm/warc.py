"""WARC archives with a gzip member for each record and an index of their offsets.

Crawls often arrive as one gzip stream over a whole file, which can only be read
from its start. The normaliser inflates such a stream once and writes every
record as a member of its own, with a sidecar file that tells where each record
lies, so a reader can fetch any record alone. Records and payloads are streamed.
"""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.llm import files

#: Equal payloads below this size are stored again rather than referred to.
LEAST_SHARED = 100
LEVEL = 1
PIECE = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> Iterator[bytes]:
    """The bytes of a response record, or of a revisit record that refers to page ``first``.

    A revisit keeps the HTTP headers, which give the payload's size, but not the payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    number = "" if page_id is None else page_id
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{number}>",
        "WARC-Target-URI": quote(url or f"urn:page:{number}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if first is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": REVISIT}
    body = payload if first is None else b""
    head["Content-Length"] = str(len(http) + len(body))
    yield ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + http
    yield from (body[at : at + PIECE] for at in range(0, len(body), PIECE))
    yield b"\r\n\r\n"


def deflate(parts: Iterable[bytes], out: BinaryIO) -> int:
    """Writes the parts as one gzip member; returns its size."""
    packer, size = zlib.compressobj(LEVEL, zlib.DEFLATED, 31), 0
    for part in parts:
        size += out.write(packer.compress(part))
    return size + out.write(packer.flush())


def headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The lines up to the next empty one, as they are and by name; nothing at the end of the stream."""
    lines = []
    while (line := stream.readline()) and line != b"\r\n":
        lines.append(line)
    pairs = (x.decode("utf-8", "replace").partition(":") for x in lines[1:])
    return b"".join([*lines, line]), {k.lower(): v.strip() for k, _, v in pairs}


def body(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        part = stream.read(min(size, PIECE))
        if not part:
            raise EOFError("a record ends early")
        size -= len(part)
        yield part


def normalise(source: str, folder: str) -> tuple[str, str]:
    """Rewrites a gzip file of any members with one for each record; returns the new file and its index.

    A line of the index has a record's offset, compressed size and id.
    """
    target = files.new_file(folder, ".warc.gz")
    index, at = target + ".index", 0
    with files.read(source) as raw, gzip.GzipFile(fileobj=raw) as whole, files.create(target) as out, files.create(index) as places:
        while (head := headers(whole))[0]:
            def parts(head=head) -> Iterator[bytes]:
                yield head[0]
                yield from body(whole, int(head[1]["content-length"]))
                yield whole.read(4)

            size = deflate(parts(), out)
            places.write(f"{at} {size} {head[1]['warc-record-id']}\n".encode())
            at += size
    return target, index


def page_number(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def read_record(stream: BinaryIO) -> dict:
    """What a record says about its page; the payload of a response is checked against its digest."""
    head = headers(stream)[1]
    http_bytes, http = headers(stream)
    digest, size = head["warc-payload-digest"].removeprefix("sha256:"), int(http["content-length"])
    if head["warc-type"] == "response":
        seen = hashlib.sha256()
        for part in body(stream, int(head["content-length"]) - len(http_bytes)):
            seen.update(part)
        if seen.hexdigest() != digest:
            raise ValueError(f"the payload of {head['warc-record-id']} doesn't match its digest")
    return {
        "page_id": page_number(head["warc-record-id"]), "payload_bytes": size, "payload_digest": digest,
        "record_type": head["warc-type"], "refers_to": page_number(head.get("warc-refers-to")),
    }


def archive(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for every row of (page_id, url, html); returns (file), one gzip stream for each task.

    Of equal payloads the page with the smallest id is stored, and the others refer to
    it. A null html is an empty payload; pages without an id never stand for others
    unless none of them has one.
    """
    full = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = full.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    ready = full.join(shared.select("digest", "first"), "digest", "left")
    ready = ready.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True))
        if (row := next(rows, None)) is None:
            return
        name = files.new_file(folder, ".whole.warc.gz")

        def parts() -> Iterator[bytes]:
            values = row
            while values is not None:
                yield from record(*(v.as_py() for v in values))
                values = next(rows, None)

        with files.create(name) as out:
            deflate(parts(), out)
        yield pa.RecordBatch.from_pydict({"file": [name]})

    return ready.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "file string")


def normalise_archives(found: DataFrame, folder: str) -> DataFrame:
    """(file, index) of the normalised form of each archive in (file)."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                target, index = normalise(name, folder)
                yield pa.RecordBatch.from_pydict({"file": [target], "index": [index]})

    return found.mapInArrow(rewrite, "file string, index string")


def read_archives(normalised: DataFrame) -> DataFrame:
    """One row for each record, fetched by its place in the index."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, index in zip(batch.column("file").to_pylist(), batch.column("index").to_pylist(), strict=True):
                found = []
                with files.read(name) as stored, files.read(index) as places:
                    for line in io.BufferedReader(places):
                        at, size, _ = line.split(b" ", 2)
                        stored.seek(int(at))
                        found.append(read_record(gzip.GzipFile(fileobj=io.BytesIO(stored.read(int(size))))))
                        if len(found) == 10_000:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    return normalised.mapInArrow(fetch, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archives all pages in ``folder``, normalises the archives and reads every record back."""
    whole = archive(pages, f"{folder}/whole").checkpoint()
    tasks = max(1, whole.count())  # one archive for each task
    normalised = normalise_archives(whole.repartition(tasks), f"{folder}/records").checkpoint()
    return read_archives(normalised)
