"""WARC archives as a Spark data source, and web pages stored in them with repeated payloads only once.

    read_warc(spark, folder).where("record_type = 'response' AND target_uri LIKE 'https://%'")

Whole files are dealt out to partitions by size. Filters on header columns reach the reader, which parses a
record's headers first; of records that don't pass, the payload is neither unpacked nor decoded. Archives
written here note each record's packed length in its gzip header, so such payloads aren't even read.

Files are opened with ``pyarrow.fs``: local and shared folders, S3, GCS, and HDFS where its client library is
installed.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    LessThan,
    LessThanOrEqual,
    Not,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)

from invoflow.llm.texts import read_corpus_table, shared_folder

SCHEMA = (
    "file string, offset long, record_type string, record_id string, target_uri string, date string, refers_to string, "
    "payload_digest string, content_type string, payload_length long, payload binary"
)
ARROW_SCHEMA = pa.schema([(c.split(" ")[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split(" ")[1]])
                          for c in SCHEMA.split(", ")])
HEADER_COLUMNS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "content_type": "content-type",
}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Files of one partition together, and the size at which a writer begins a new file.
PARTITION_BYTES, FILE_BYTES = 128 << 20, 256 << 20
# Payloads of one batch handed to Spark, and bytes read or unpacked at once.
BATCH_BYTES, CHUNK = 8 << 20, 1 << 16
END = b"\r\n\r\n"


def store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; ``file:`` paths may have any number of slashes."""
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


def packed(record: bytes, level: int = 6) -> bytes:
    """A gzip member of its own, whose header field SL holds its packed and unpacked length where 32 bits suffice."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush() + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    if len(body) + 24 >= 1 << 32 or len(record) >= 1 << 32:
        return b"\x1f\x8b\x08\x00" + bytes(5) + b"\xff" + body
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"SL", 8, len(body) + 24, len(record)) + body


def _line(name: str, value: object) -> str:
    return "" if value is None else f"{name}: " + re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", str(value)) + "\r\n"


def record_bytes(row: dict) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone, which tells the length of the full payload."""
    payload = row["payload"] or b""
    length = row["payload_length"] if row["payload_length"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\n{_line('Content-Type', row['content_type'])}Content-Length: {length}\r\n\r\n".encode()
    digest = row["payload_digest"] and "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    head = "WARC/1.1\r\n" + "".join(_line(name, value) for name, value in (
        ("WARC-Type", row["record_type"]), ("WARC-Record-ID", row["record_id"] and f"<{row['record_id']}>"),
        ("WARC-Date", row["date"]), ("WARC-Target-URI", row["target_uri"]), ("WARC-Payload-Digest", digest),
        ("WARC-Refers-To", row["refers_to"] and f"<{row['refers_to']}>"),
        ("WARC-Profile", PROFILE if row["record_type"] == "revisit" else None),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(http) + len(payload)),
    ))
    return head.encode() + b"\r\n" + http + payload + END


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; a continued line belongs to the one before."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


class Unpacked:
    """The bytes of one record, unpacked only as far as they are asked for."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start = file, start
        file.seek(start)
        raw = file.read(CHUNK)
        self.gzip, self.next = raw[:2] == b"\x1f\x8b", None
        if self.gzip and len(raw) > 24 and raw[3] & 4 and raw[12:14] == b"SL":
            self.next = start + struct.unpack("<I", raw[16:20])[0]
        self.unpacker = zlib.decompressobj(31)
        self.raw, self.read, self.data = raw, start + len(raw), b""

    def more(self) -> bytes:
        """The next bytes of the record or, unpacked, of the file; empty at the end."""
        while self.raw:
            data, rest = (self.unpacker.decompress(self.raw, CHUNK), self.unpacker.unconsumed_tail) if self.gzip else (self.raw, b"")
            if self.gzip and self.unpacker.eof:
                self.next = self.read - len(self.unpacker.unused_data)
                self.raw = b""
            else:
                self.raw = rest or self.file.read(CHUNK)
                self.read += 0 if rest else len(self.raw)
            if data:
                return data
        return b""

    def until(self, mark: bytes) -> bytes:
        """Everything up to ``mark``, which is passed over; all that is left, if it doesn't come."""
        seen = 0
        while (at := self.data.find(mark, max(0, seen - len(mark)))) < 0:
            seen, more = len(self.data), self.more()
            if not more:
                at = len(self.data)
                break
            self.data += more
        out, self.data = self.data[:at], self.data[at + len(mark) :]
        return out

    def take(self, size: int) -> bytes:
        parts = [self.data]
        held = len(self.data)
        while held < size and (more := self.more()):
            parts.append(more)
            held += len(more)
        self.data = b"".join(parts)
        out, self.data = self.data[:size], self.data[size:]
        return out

    def end(self, head: int, length: int) -> int:
        """Where the next record starts, given the sizes of this one's header and block."""
        if not self.gzip:
            return self.start + head + len(END) + length + len(END)
        while self.next is None and self.more():
            pass
        return self.next if self.next is not None else self.read


def records(path: str, wanted: Callable[[dict], bool], with_payload: bool = True) -> Iterator[dict]:
    """Records of one archive whose header columns are ``wanted``."""
    system, at = store(path)
    start = 0
    with system.open_input_file(at) as file:
        size = file.size()
        while start < size:
            record = Unpacked(file, start)
            head = record.until(END)
            if not head.lstrip().startswith(b"WARC/"):
                if head.strip():
                    raise ValueError(f"no WARC record at byte {start} of {path}")
                break
            fields = _fields(head.lstrip())
            row = {name: fields.get(header) for name, header in HEADER_COLUMNS.items()}
            for name in ("record_id", "refers_to", "target_uri"):
                row[name] = row[name] and row[name].removeprefix("<").removesuffix(">")
            if (row["payload_digest"] or "").lower().startswith("sha1:") and len(row["payload_digest"]) == 37:
                row["payload_digest"] = base64.b32decode(row["payload_digest"][5:].upper()).hex()
            length = int(fields.get("content-length", 0))
            if wanted(row):
                row |= {"file": path, "offset": start, "payload": None, "payload_length": length}
                http = b""
                if (row["content_type"] or "").startswith("application/http"):
                    http = record.until(END) + END
                    inner = _fields(http)
                    row["payload_length"] = length - len(http)
                    row["content_type"] = inner.get("content-type")
                    if row["record_type"] == "revisit" and inner.get("content-length", "").isdigit():
                        row["payload_length"] = int(inner["content-length"])
                if with_payload and row["record_type"] != "revisit":
                    row["payload"] = record.take(length - len(http))
                yield row
            start = record.end(len(head), length)


COMPARED = {
    EqualTo: lambda x, v: x == v, In: lambda x, v: x in v, GreaterThan: lambda x, v: x > v, LessThan: lambda x, v: x < v,
    GreaterThanOrEqual: lambda x, v: x >= v, LessThanOrEqual: lambda x, v: x <= v, StringStartsWith: str.startswith,
    StringEndsWith: str.endswith, StringContains: lambda x, v: v in x,
}


def holds(condition: Filter, row: dict) -> bool | None:
    """Whether ``row`` passes, by SQL's rules for nulls."""
    if isinstance(condition, Not):
        inner = holds(condition.child, row)
        return None if inner is None else not inner
    value = row[condition.attribute[0]]
    if isinstance(condition, (IsNull, IsNotNull)):
        return (value is None) == isinstance(condition, IsNull)
    if isinstance(condition, EqualNullSafe):
        return value == condition.value
    return None if value is None or condition.value is None else COMPARED[type(condition)](value, condition.value)


def understood(condition: Filter) -> bool:
    if isinstance(condition, Not):
        return understood(condition.child)
    # A record's own content type is only known after its HTTP header.
    known = isinstance(condition, (IsNull, IsNotNull, EqualNullSafe, *COMPARED))
    return known and condition.attribute[0] in HEADER_COLUMNS and condition.attribute[0] != "content_type"


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.partition_bytes = int(options.get("partitionbytes", PARTITION_BYTES))
        self.pushdown = options.get("pushdown", "false").lower() == "true"
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if self.pushdown and understood(condition):
                self.filters.append(condition)
            else:
                yield condition

    def partitions(self) -> list[Files]:
        """Files in name order, as many to a partition as its size allows.

        Of folders written by this source only the files of finished writes count.
        """
        system, at = store(self.path)
        found = [system.get_file_info(at)]
        if found[0].type == fs.FileType.Directory:
            found = system.get_file_info(fs.FileSelector(at, recursive=True))
        lists = [f for f in found if f.base_name.startswith("_written-")]
        archives = sorted((f for f in found if re.search(r"\.warc(\.gz)?$", f.base_name)), key=lambda f: f.path)
        if lists:
            done = set()
            for file in lists:
                with system.open_input_stream(file.path) as stream:
                    done.update(json.loads(stream.read()))
            archives = [f for f in archives if f.base_name in done]
        scheme = re.match(r"(\w+://[^/]*)?", "" if self.path.startswith("file:") else self.path)[0]
        prefix = scheme if isinstance(system, fs.HadoopFileSystem) else scheme and scheme.partition("//")[0] + "//"
        out, room = [], 0
        for file in archives:
            if not out or file.size > room:
                out.append(Files([]))
                room = self.partition_bytes
            out[-1].paths.append(prefix + file.path)
            room -= file.size
        return out or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for path in partition.paths:
            for row in records(path, lambda row: all(holds(f, row) for f in self.filters), self.with_payload):
                held.append(row)
                size += len(row["payload"] or b"") + 500
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, ARROW_SCHEMA)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, ARROW_SCHEMA)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows with the columns of this source (file and offset aside) as gzip archives.

    Attempts write under names of their own, and only those in the list of a finished write are read.
    """

    def __init__(self, options: dict[str, str], overwrite: bool):
        if overwrite:
            raise ValueError("archives are only added to: use mode append")
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, at = store(self.path)
        system.create_dir(at, recursive=True)
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, out = [], None
        for batch in iterator:
            for start in range(0, len(batch), 100):
                for row in batch.slice(start, 100).to_pylist():
                    if out is None:
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = system.open_output_stream(f"{at}/{names[-1]}", compression=None)
                    out.write(packed(record_bytes(row | {"date": row["date"] or now})))
                    if out.tell() > FILE_BYTES:
                        out.close()
                        out = None
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, at = store(self.path)
        system.create_dir(at, recursive=True)
        with system.open_output_stream(f"{at}/_written-{uuid.uuid4().hex}") as out:
            out.write(json.dumps([name for m in messages if m for name in m.files]).encode())


class WarcSource(DataSource):
    """Options: ``payload`` (false leaves payloads packed and null), ``partitionBytes``, and ``pushdown``.

    Spark keeps the filters of a DataFrame's last query for its next one, unless that has some as well. So
    they are only taken from readers made by ``read_warc``, whose every query has one.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options, overwrite)


def use_warc(spark: SparkSession) -> None:
    """Make the format known to the session and let filters reach sources written in Python."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Records of the archives at ``path`` (a file or folder); filters on header columns are applied while reading.

    Records without a WARC-Type, which the format demands, are left out.
    """
    use_warc(spark)
    rows = spark.read.format("warc").options(pushdown="true", **options).load(path)
    return rows.where("record_type IS NOT NULL")


# Shorter payloads cost less than a reference to them.
LEAST_REPEATED = 1000


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Of pages with equal html of at least LEAST_REPEATED bytes the one with the largest page_id is stored, the
    others revisit it. Null html is empty; a page without a page_id is stored without a record id.
    """
    use_warc(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumns({"payload_digest": F.sha1("payload"), "payload_length": F.length("payload").cast("long")})
    long_ones = pages.where((F.col("payload_length") >= LEAST_REPEATED) & F.col("page_id").isNotNull())
    # One row per repeated payload, however many pages share it.
    repeated = long_ones.groupBy("payload_digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    repeated = repeated.where("n > 1").drop("n")
    rows = pages.join(repeated, "payload_digest", "left")
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name("page_id").alias("record_id"),
        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"), F.when(revisit, name("stored")).alias("refers_to"),
        "payload_digest", F.lit("text/html; charset=utf-8").alias("content_type"), "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives in ``folder`` hold: page_id, payload_bytes, payload_digest, record_type, refers_to and url.

    Length and digest of stored pages are taken from the payloads themselves.
    """
    rows = read_warc(spark, folder).where(F.col("record_type").isin("response", "revisit"))
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return rows.select(
        number("record_id").alias("page_id"), F.coalesce(F.length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"), F.col("target_uri").alias("url"),
    )


def page_archives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and list the records of the archives."""
    folder = shared_folder(spark)
    archive_pages(read_corpus_table(spark, base_dir, "pages"), folder)
    return archived_pages(spark, folder)
