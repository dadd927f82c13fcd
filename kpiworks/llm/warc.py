"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` plans one partition per run of archive files (files
are whole units: a gzip member cannot be found from the middle of a file), and
``df.write.format("warc").save(folder)`` writes one archive per task. The reader parses the
headers of a record first; records that the pushed filters exclude, and the payloads of reads
that ask for headers only, are skipped without being decoded.

Filters on ``record_type`` and on the header columns are pushed down when
``spark.sql.python.filterPushdown.enabled`` is true; ``read_archive`` sets it.

Archives are reached with ``pyarrow.fs``, so the folder may be on any store it knows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, In,
                                    InputPartition, IsNotNull, IsNull, WriterCommitMessage)

from kpiworks.llm.storage import new_folder
from kpiworks.sources.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, date string, "
          "payload_digest string, payload_length bigint, refers_to string, payload binary")
#: Header of each column but the last.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type",
           "target_uri": "WARC-Target-URI", "date": "WARC-Date",
           "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length",
           "refers_to": "WARC-Refers-To"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 32 << 20
READ_BYTES = 1 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def header_text(value: str) -> str:
    """A header value on one line: control characters are percent-encoded, nothing else is."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in value)


def record_bytes(row) -> bytes:
    """One record: version line, headers, empty line, block and two line ends. NULL columns
    have no header; a revisit has no block."""
    payload = b"" if row["record_type"] == "revisit" else bytes(row["payload"] or b"")
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if row[column] is not None:
            lines.append(f"{header}: {header_text(str(row[column]))}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {PROFILE}")
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


class Member:
    """A file of gzip members or of plain text, read in order and in bounded steps."""

    def __init__(self, file) -> None:
        self.file, self.held, self.ended = file, bytearray(), False
        head = file.read(READ_BYTES)
        self.gzipped = head[:2] == b"\x1f\x8b"
        self.inflate = zlib.decompressobj(31) if self.gzipped else None
        self.raw = head
        self.grow()

    def grow(self) -> bool:
        """Take in more text; false at the end of the file."""
        while True:
            if not self.raw:
                self.raw = self.file.read(READ_BYTES)
                if not self.raw:
                    return False
            if not self.gzipped:
                self.held += self.raw
                self.raw = b""
                return True
            out = self.inflate.decompress(self.raw, READ_BYTES)
            self.raw = self.inflate.unconsumed_tail
            if self.inflate.eof:
                self.raw = self.inflate.unused_data
                self.inflate = zlib.decompressobj(31)
            if out:
                self.held += out
                return True

    def until(self, mark: bytes) -> bytes | None:
        """The text up to and without ``mark``; None when the file has ended."""
        looked = 0
        while (at := self.held.find(mark, looked)) < 0:
            looked = max(0, len(self.held) - len(mark) + 1)
            if not self.grow():
                if self.held.strip():
                    raise ValueError("the archive ends within a record's headers")
                return None
        out = bytes(self.held[:at])
        del self.held[:at + len(mark)]
        return out

    def take(self, n: int, keep: bool) -> bytes:
        """The next ``n`` bytes, or nothing of them when they are not to be kept."""
        got = bytearray()
        while n:
            if not self.held and not self.grow():
                raise ValueError("the archive ends within a record's block")
            part = self.held[:n]
            del self.held[:len(part)]
            n -= len(part)
            if keep:
                got += part
        return bytes(got)


def parse_headers(text: bytes) -> dict[str, str]:
    """Header names in lower case with their values; the version line is left out."""
    pairs = (line.split(":", 1) for line in text.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def read_records(file, keep, payload: bool = True) -> Iterator[tuple]:
    """The records of an open archive as rows of ``SCHEMA`` for which ``keep(row dict)`` holds;
    ``keep`` sees the header columns, before the block is read."""
    source = Member(file)
    while (text := source.until(b"\r\n\r\n")) is not None:
        headers = parse_headers(text.lstrip(b"\r\n"))
        row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
        row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
        wanted = keep(row)
        block = source.take(int(headers["content-length"]), wanted and payload)
        source.take(4, False)
        if wanted:
            yield (*row.values(), block if payload and row["record_type"] != "revisit" else None)


@dataclass
class Files(InputPartition):
    """Archive files that one task reads."""

    paths: tuple[str, ...]


class WarcReader(DataSourceReader):
    """Plans partitions of whole files and applies the pushed filters to parsed headers."""

    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, In, IsNull, IsNotNull)):
                self.tests.append((column, type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self):
        store, path = open_store(self.path)
        found = store.get_file_info(fs.FileSelector(path))
        files = sorted((f for f in found if f.type == fs.FileType.File
                        and f.base_name.endswith((".warc", ".warc.gz"))), key=lambda f: f.path)
        groups: list[list[str]] = []
        room = 0
        for f in files:
            if not groups or f.size > room:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(f.path)
            room -= f.size
        return [Files(tuple(g)) for g in groups] or [Files(())]

    def keep(self, row: dict) -> bool:
        for column, test, value in self.tests:
            x = row[column]
            if not {"EqualTo": lambda: x is not None and x == value, "In": lambda: x in value,
                    "IsNull": lambda: x is None, "IsNotNull": lambda: x is not None}[test]():
                return False
        return True

    def read(self, partition):
        store, _ = open_store(self.path)
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as file:
                yield from read_records(file, self.keep, self.payload)


@dataclass
class Written(WriterCommitMessage):
    """The unfinished file of a task and its final name."""

    part: str | None
    final: str | None


class WarcWriter(DataSourceWriter):
    """One archive per task, a gzip member per record. Files get their names when the whole job
    has succeeded; a retried or duplicated task writes a file of its own."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator):
        store, path = open_store(self.path)
        task = TaskContext.get()
        name = f"{path}/part-{task.partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        file = None
        for row in iterator:
            if file is None:
                store.create_dir(path, recursive=True)
                file = store.open_output_stream(name + ".unfinished", compression=None)
            squeeze = zlib.compressobj(1, zlib.DEFLATED, 31)
            file.write(squeeze.compress(record_bytes(row)) + squeeze.flush())
        if file is None:
            return Written(None, None)
        file.close()
        return Written(name + ".unfinished", name)

    def commit(self, messages):
        store, path = open_store(self.path)
        store.create_dir(path, recursive=True)
        for m in messages:
            if m is not None and m.part:
                store.move(m.part, m.final)

    def abort(self, messages):
        store, _ = open_store(self.path)
        for m in messages:
            if m is not None and m.part:
                store.delete_file(m.part)


class WarcSource(DataSource):
    """The source ``warc``; option ``payload`` = false leaves all blocks undecoded."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"])


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder; without ``payload`` only their headers."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_archive(records: DataFrame, path: str) -> None:
    """Write rows with the columns of ``SCHEMA`` as archives in a folder."""
    records.sparkSession.dataSource.register(WarcSource)
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    records.select(columns).write.format("warc").mode("append").save(path)


def with_revisits(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                  least: int = 1000, date: str | None = None) -> DataFrame:
    """A record per page, the payload being its ``html`` in UTF-8 (NULL: empty). Among equal
    payloads of at least ``least`` bytes the page with the largest key keeps the payload, the
    others become revisits of it. Pages are told apart by ``key``; a NULL ``url`` gives a record
    without target. Payloads are equal when their SHA-1 digests are.

    Payloads move once, when the few repeated digests are joined; the planner broadcasts those
    if they are small, and splits the hot digest of a page with many copies otherwise."""
    stamp = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), body.alias("payload"))
    rows = rows.withColumns({"payload_length": F.octet_length("payload").cast("bigint"),
                             "digest": F.sha1("payload")})
    kept = (rows.filter(F.col("payload_length") >= least).groupBy("digest")
            .agg(F.max("key").alias("kept"), F.count("*").alias("n")).filter("n > 1")
            .select("digest", "kept"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("kept").isNotNull() & (F.col("kept") != F.col("key"))
    return rows.join(kept, "digest", "left").select(
        name("key").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.lit(stamp).alias("date"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        "payload_length", F.when(revisit, name("kept")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def page_number(name: str):
    """The page key within a record id."""
    return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("bigint")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table below the checkpoint folder, read the archives back and list
    their records: page, length and digest of the full payload, record type and, for revisits,
    the page that holds the payload. Digests of stored payloads are computed anew from what was
    read, so a damaged archive would show."""
    path = new_folder(spark, "warc")
    write_archive(with_revisits(read_table(spark, data_dir, "pages")), path)
    rows = read_archive(spark, path)
    stored = F.col("record_type") == "response"
    return rows.select(
        page_number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_length"))
        .alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", ""))
        .alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page_number("refers_to")).alias("refers_to"),
        "target_uri")
