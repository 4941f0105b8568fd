"""Write web pages to WARC archives and read the archives back in sequence.

Every record is a gzip member of its own, so a reader can start at any record and never needs
more than one in memory. Of pages with equal payloads the one with the smallest id is stored
as a response; the others become revisit records that refer to it and hold HTTP headers only.

Each task writes one archive under a name of its own attempt. Only archives in the returned
table count, so files that a lost or repeated task left behind are never read. Archives go to
and come from any file system that Arrow reaches by its address.

A null page is an empty payload; payloads under ``LEAST_BYTES`` are always stored. Rows that
repeat id and payload of a response are responses too. A null id is kept, and never referred to.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.rows import materialize
from starling.session import run_folder

#: Smaller payloads aren't worth a reference.
LEAST_BYTES = 100
CHUNK = 1 << 16
BATCH_BYTES = 8 << 20
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"
_PAGE = "urn:page:"


def plan_records(pages: DataFrame, page_id: str, url: str, html: str, least_bytes: int) -> DataFrame:
    """Each page's payload and digest, and for a revisit the page that it refers to."""
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    pages = pages.select(
        F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    # Only ids and digests meet by digest; the pages themselves are dealt out by id.
    ids = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = ids.join(firsts, "digest").where("page_id != refers_to").distinct()
    return pages.join(revisits, ["page_id", "digest"], "left")


def encode_record(page: dict, date: str) -> bytes:
    """One record as a gzip member."""
    payload, refers_to = page["payload"], page["refers_to"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"] is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x1f%\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    if refers_to is not None:
        fields |= {
            "WARC-Refers-To": f"<{_PAGE}{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    member = zlib.compressobj(wbits=31)
    return member.compress(head.encode()) + member.compress(block + b"\r\n\r\n") + member.flush()


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it. Spark writes S3 addresses as ``s3a://``, Arrow as ``s3://``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", address))


def write_archives(
    pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = LEAST_BYTES
) -> DataFrame:
    """Write all pages to archives in ``folder``; returns the archives: path, records."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = file_system(folder)
        system.create_dir(root)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        n = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    out.write(encode_record({k: batch.column(k)[i].as_py() for k in batch.schema.names}, date))
                n += batch.num_rows
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})

    return materialize(plan_records(pages, page_id, url, html, least_bytes).mapInArrow(write, "path string, records bigint"), "archives")


class Member:
    """Reads one gzip member after the other from a stream, decompressing no more than is asked for."""

    def __init__(self, stream):
        self.stream, self.raw, self.plain, self.zip = stream, b"", b"", None

    def more(self) -> bool:
        """Decompress a little more; False at the end of the member."""
        if self.zip is None:
            self.zip = zlib.decompressobj(31)
        if self.zip.eof:
            return False
        if not self.raw:
            self.raw = self.stream.read(CHUNK)
            if not self.raw:
                raise EOFError("the archive ends within a record")
        self.plain += self.zip.decompress(self.raw, CHUNK)
        self.raw = self.zip.unconsumed_tail or self.zip.unused_data
        return True

    def next(self) -> bool:
        """Go to the next member, if there is one."""
        while self.more() if self.zip else False:
            self.plain = b""
        self.plain, self.zip = b"", None
        self.raw = self.raw or self.stream.read(CHUNK)
        return bool(self.raw)

    def head(self) -> tuple[str, dict[str, str]]:
        """First line and fields, up to an empty line."""
        while b"\r\n\r\n" not in self.plain:
            if not self.more():
                raise ValueError("a record has no end of its header")
        head, _, self.plain = self.plain.partition(b"\r\n\r\n")
        first, *lines = head.decode().split("\r\n")
        return first, {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}

    def body(self, length: int) -> Iterator[bytes]:
        """Exactly ``length`` bytes, in parts."""
        while length:
            if not self.plain and not self.more():
                raise ValueError("a record is shorter than its content length")
            part, self.plain = self.plain[:length], self.plain[length:]
            length -= len(part)
            yield part


def read_records(stream) -> Iterator[dict]:
    """All records of an archive with their payloads; raises ValueError where a digest doesn't fit."""
    member = Member(stream)
    while member.next():
        version, fields = member.head()
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        block, parts = hashlib.sha256(), []
        for part in member.body(int(fields["content-length"])):
            block.update(part)
            parts.append(part)
        http, _, payload = b"".join(parts).partition(b"\r\n\r\n")
        digest, revisit = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"] == "revisit"
        if block.hexdigest() != fields["warc-block-digest"].removeprefix("sha256:"):
            raise ValueError(f"the block of {fields['warc-record-id']} is damaged")
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
        page = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(_PAGE)) else None
        length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        uri = fields.get("warc-target-uri")
        yield {
            "page_id": page("warc-record-id"),
            "url": uri and re.sub(r"%(0[0-9A-F]|1[0-9A-F]|25|7F)", lambda c: chr(int(c[1], 16)), uri),
            "record_type": fields["warc-type"],
            "refers_to": page("warc-refers-to"),
            "payload_bytes": length,
            "payload_digest": digest,
            "payload": None if revisit else payload,
        }


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """Every record of the ``archives`` (path); each file is read in sequence by one task."""
    schema = RECORDS + (", payload binary" if payload else "")
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(column.split()[0], kinds[column.split()[1]]) for column in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x.as_py() for batch in batches for x in batch.column("path")):
            system, name = file_system(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression=None) as stream:
                for record in read_records(stream):
                    rows.append({k: record[k] for k in names})
                    held += 200 + (len(record["payload"] or b"") if payload else 0)
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared working folder."""
    return run_folder(spark, "warc")
