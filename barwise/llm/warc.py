"""WARC archives as a Spark data source.

    register(spark)
    records.write.format("warc").mode("append").save(path)
    spark.read.format("warc").option("payload", "true").load(path)

Archives hold one gzip member per record, as the WARC standard recommends, with
the member's length in its header.  Each archive file is one partition.  The
reader parses a record's headers first; predicates on the record type and other
headers are pushed down to it, and a payload that is not wanted is skipped
without being decompressed.  Paths are opened with `pyarrow.fs`, so they can be
local or in any store it knows.
"""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length bigint, payload binary"
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16
MAX_ARCHIVE = 256 << 20
BATCH_BYTES = 8 << 20


def gzip_member(data: bytes) -> bytes:
    """One gzip member whose header field `sl` tells its own length and that of its content."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 24 + len(body) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def make_record(row: dict, date: str) -> bytes:
    """A response record with its payload, or a revisit record with the response's HTTP headers only.

    The row's digest is hexadecimal; the archive has it in base 32, as is usual.
    """
    payload = row["payload"] or b""
    length = row["payload_length"] if row["payload_length"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    body = http + (b"" if row["record_type"] == "revisit" else payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['payload_digest'])).decode()}",
    ]
    if row["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + quote(row["target_uri"], safe="".join(map(chr, range(33, 127)))))
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
        if row["refers_to"] is not None:
            lines.append(f"WARC-Refers-To: <{row['refers_to']}>")
    lines.append(f"Content-Length: {len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


class Member:
    """One gzip member, decompressed only as far as it is read."""

    def __init__(self, stream: pa.NativeFile, start: int):
        self.stream, self.start, self.data = stream, start, b""
        stream.seek(start)
        self.raw = stream.read(CHUNK)
        self.packed = 0  # bytes taken from the file so far
        self.unzip = zlib.decompressobj(31)
        known = len(self.raw) >= 24 and self.raw[3] == 4 and self.raw[12:14] == b"sl"
        self.length = struct.unpack("<I", self.raw[16:20])[0] if known else None

    def more(self) -> bool:
        """Decompress another piece; false at the end."""
        if self.unzip.eof or not self.raw:
            return False
        piece = self.raw
        self.data += self.unzip.decompress(piece)
        self.packed += len(piece) - len(self.unzip.unused_data)
        self.raw = b"" if self.unzip.eof else self.stream.read(CHUNK)
        return True

    def until_blank_line(self, at: int) -> int:
        """Position after the blank line that ends the headers starting at `at`, or -1."""
        while (end := self.data.find(b"\r\n\r\n", at)) < 0:
            if not self.more():
                return -1
        return end + 4

    def next_start(self) -> int:
        if self.length is None:
            while self.more():
                self.data = b""
            return self.start + self.packed
        return self.start + self.length


@dataclass
class Archive(InputPartition):
    path: str

    def __init__(self, path: str):
        self.path = path


def header_values(headers: dict[str, str]) -> dict[str, str | None]:
    row = {c: headers.get(h) for c, h in HEADERS.items()}
    for c in ("record_id", "refers_to"):
        row[c] = row[c].strip("<>") if row[c] else None
    row["payload_digest"] = (row["payload_digest"] or "").rpartition(":")[2] or None
    return row


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        """Take predicates on single headers; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column not in HEADERS:
                yield f
            elif isinstance(f, EqualTo):
                self.tests.append((column, "in", (f.value,)))
            elif isinstance(f, In):
                self.tests.append((column, "in", tuple(f.value)))
            elif isinstance(f, StringStartsWith):
                self.tests.append((column, "starts", f.value))
            elif isinstance(f, IsNotNull):
                self.tests.append((column, "known", None))
            else:
                yield f

    def partitions(self) -> list[Archive]:
        fs, root = pafs.FileSystem.from_uri(self.path)
        found = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
        return [Archive(i.path) for i in sorted(found, key=lambda i: i.path) if i.is_file and i.path.endswith(".warc.gz")]

    def wanted(self, row: dict) -> bool:
        for column, test, value in self.tests:
            own = row[column]
            if own is None or test == "in" and own not in value or test == "starts" and not own.startswith(value):
                return False
        return True

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        fields = [*HEADERS, "payload_length", "payload"]
        schema = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_length", pa.int64()), ("payload", pa.binary())])
        rows: list[dict] = []
        held = 0
        if partition is not None and partition.path:
            for row in self.records(partition.path):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist([{c: r[c] for c in fields} for r in rows], schema)

    def records(self, path: str) -> Iterator[dict]:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        with fs.open_input_file(path) as stream:
            at, size = 0, stream.size()
            while at < size:
                member = Member(stream, at)
                body = member.until_blank_line(0)
                if body < 0:
                    raise ValueError(f"{path}: no WARC headers at byte {at}")
                row = header_values(parse_headers(member.data[:body]))
                if self.wanted(row):
                    payload = member.until_blank_line(body)
                    http = parse_headers(member.data[body:payload]) if payload > 0 else {}
                    row["payload_length"] = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
                    row["payload"] = None
                    if self.payload and row["record_type"] == "response":
                        while member.more():
                            pass
                        row["payload"] = member.data[payload:-4]
                    yield row
                at = member.next_start()


@dataclass
class Written(WriterCommitMessage):
    files: list[tuple[str, str]]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write staged archives; the commit moves those of successful tasks into place."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, root = pafs.FileSystem.from_uri(self.path)
        files: list[tuple[str, str]] = []
        out, size = None, 0
        try:
            for batch in iterator:
                for at in range(0, batch.num_rows, 256):
                    for row in batch.slice(at, 256).to_pylist():
                        if out is None or size > MAX_ARCHIVE:
                            if out is not None:
                                out.close()
                            name = f"{uuid.uuid4().hex}.warc.gz"
                            files.append((f"{root}/_staged/{name}", f"{root}/{name}"))
                            fs.create_dir(f"{root}/_staged", recursive=True)
                            out, size = fs.open_output_stream(files[-1][0], compression=None), 0
                        size += out.write(gzip_member(make_record(row, self.date)))
        finally:
            if out is not None:
                out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        for message in messages:
            for staged, final in message.files if message else []:
                fs.move(staged, final)

    def abort(self, messages: list[Written | None]) -> None:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        for message in messages:
            for staged, _ in message.files if message else []:
                fs.delete_file(staged)


class WarcDataSource(DataSource):
    """Options: `payload` (read payloads, default false) and `date` (of written records)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "false").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added: write to a new path, or with mode append")
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Rows for the WARC writer: one record per page, repeated payloads as revisits.

    Of pages with equal payloads of at least `min_bytes` bytes, that with the
    largest key is the response and the others refer to it.  Rows that share the
    largest key are all responses.  A null payload is an empty one.  Only
    payloads that occur twice or more take part in the join.
    """
    payload = F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b""))
    records = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), payload.alias("payload"))
    records = records.withColumns({"payload_length": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    repeated = (
        records.filter(F.col("payload_length") >= min_bytes)
        .groupBy("sha1").agg(F.max("key").alias("first_key"), F.count("*").alias("n"))
        .filter((F.col("n") > 1) & F.col("first_key").isNotNull()).drop("n")
    )
    revisit = F.col("first_key").isNotNull() & ~F.col("key").eqNullSafe(F.col("first_key"))
    name = lambda k: F.concat(F.lit("urn:page:"), F.coalesce(k.cast("string"), F.lit("")))
    return records.join(repeated, "sha1", "left").select(
        name(F.col("key")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, name(F.col("first_key"))).alias("refers_to"),
        F.col("sha1").alias("payload_digest"),
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
