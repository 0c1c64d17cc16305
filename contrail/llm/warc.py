"""Read and write web archives (WARC files) as a Spark data source named "warc".

    register_warc(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Each record is a gzip member of its own whose header tells the member's length. A
reader unpacks a record's headers first and tests the pushed-down filters on them. A record
that fails them, or whose payload nobody asked for, is skipped without being unpacked further.
Leave `payload` out of the read schema to read headers only:
spark.read.format("warc").schema(HEADER_SCHEMA).load(folder).

Files are reached through pyarrow's file systems, so folders may lie on any store it knows.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

HEADER_SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, refers_to string, payload_digest string, payload_bytes long"
)
SCHEMA = HEADER_SCHEMA + ", payload binary"
# The archive header field behind each text column.
FIELDS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Small files are read together up to this many bytes.
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
MANIFEST = "_written-"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def packed(record: bytes, level: int = 4) -> bytes:
    """One gzip member whose extra field "sl" holds its packed and unpacked length."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 24 + len(body) + 8
    lengths = struct.pack("<H2sHII", 12, b"sl", 8, size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + lengths + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(row: dict) -> bytes:
    """A record in archive form. The body is an HTTP response; that of a revisit has no payload, but keeps its length header."""
    payload = row["payload"] or b""
    size = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
    fields = [f"{name}: {_one_line(row[column])}" for column, name in FIELDS.items() if row[column] is not None]
    if row["record_type"] == "revisit":
        fields.append(f"WARC-Profile: {SAME_PAYLOAD}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = "\r\n".join(["WARC/1.1", *fields, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"])
    return b"".join((head.encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"))


def _one_line(value: str) -> str:
    return " ".join(value.split())


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Every task writes files of its own; a list of those that count is written when all tasks have ended well."""

    def __init__(self, folder: str, overwrite: bool):
        if overwrite:
            raise ValueError("archives are only added to a folder; write with mode('append')")
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _open(self.folder)
        system.create_dir(folder, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for row in batch.to_pylist():
                out = out or system.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(packed(record_bytes(row)))
        if out:
            out.close()
        return Written([name] if out else [])

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.folder)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed write stay unlisted, so no reader sees them."""


def files_of(path: str) -> list[tuple[str, int]]:
    """(file, bytes) of the archives below a folder, or of one archive.

    Folders that this module wrote hold lists of their files, and only listed ones count; in others every *.warc and *.warc.gz does.
    """
    system, inner = _open(path)
    info = system.get_file_info(inner)
    if info.type == fs.FileType.File:
        return [(inner, info.size)]
    found = [f for f in system.get_file_info(fs.FileSelector(inner, recursive=True)) if f.type == fs.FileType.File]
    lists = [f for f in found if f.base_name.startswith(MANIFEST)]
    listed = {name for f in lists for name in json.loads(system.open_input_stream(f.path).read())}
    return sorted((f.path, f.size) for f in found if f.base_name.endswith((".warc", ".warc.gz")) and (not lists or f.base_name in listed))


@dataclass
class Files(InputPartition):
    paths: list[str]


def _test(wanted: Filter) -> tuple[str, Callable] | None:
    """(column, test) of a filter on a text header, or None if Spark must apply it."""
    if isinstance(wanted, (EqualTo, In, StringStartsWith)) and len(wanted.attribute) == 1 and wanted.attribute[0] in FIELDS:
        column, value = wanted.attribute[0], wanted.value
        if isinstance(wanted, EqualTo):
            return column, lambda v: v == value
        if isinstance(wanted, In):
            return column, lambda v: v in value
        if isinstance(wanted, StringStartsWith):
            return column, lambda v: v is not None and v.startswith(value)
    return None


class _Stream:
    """An archive file, read ahead in large steps."""

    STEP = 1 << 20

    def __init__(self, source: pa.NativeFile):
        self.source, self.buffer, self.at = source, b"", 0

    def peek(self, size: int) -> memoryview:
        if len(self.buffer) - self.at < size:
            self.buffer = self.buffer[self.at:] + self.source.read(max(self.STEP, size - len(self.buffer) + self.at))
            self.at = 0
        return memoryview(self.buffer)[self.at:self.at + size]

    def skip(self, size: int) -> None:
        ahead = len(self.buffer) - self.at
        if size > ahead:
            self.source.seek(self.source.tell() + size - ahead)
            self.buffer, self.at = b"", 0
        else:
            self.at += size


class _Member:
    """The record at the stream's position, unpacked only as far as it is read."""

    def __init__(self, stream: _Stream):
        self.stream, start = stream, stream.peek(24)
        self.inflate = zlib.decompressobj(31) if bytes(start[:2]) == b"\x1f\x8b" else None
        self.length = 0
        if self.inflate and len(start) == 24 and start[3] & 4 and bytes(start[12:14]) == b"sl":
            self.length = struct.unpack("<I", start[16:20])[0]
        self.data, self.used = b"", 0

    def read_to(self, size: int) -> bool:
        """Have at least `size` bytes of the record unpacked; False if it ends before."""
        while len(self.data) < size:
            if self.inflate is None:
                part = bytes(self.stream.peek(size - len(self.data)))
                self.stream.skip(len(part))
            else:
                if self.inflate.eof:
                    return False
                packed_part = self.inflate.unconsumed_tail
                if not packed_part:
                    packed_part = bytes(self.stream.peek(min(self.length - self.used, 1 << 16) if self.length else 1 << 16))
                    if not packed_part:
                        return False
                    self.stream.skip(len(packed_part))
                    self.used += len(packed_part)
                part = self.inflate.decompress(packed_part, max(4096, size - len(self.data)))
                if self.inflate.eof and self.inflate.unused_data:  # the next member's start was read too
                    self.stream.buffer = self.inflate.unused_data + self.stream.buffer[self.stream.at:]
                    self.stream.at = 0
                    self.used -= len(self.inflate.unused_data)
            if not part and (self.inflate is None or self.inflate.eof):
                return False
            self.data += part
        return True

    def head(self) -> tuple[dict[str, str], int] | None:
        """(fields in lower case, where the body starts), or None at the end of the file."""
        size = 1024
        while (end := self.data.find(b"\r\n\r\n")) < 0:
            if not self.read_to(len(self.data) + (size if self.inflate else 1)) and self.data.find(b"\r\n\r\n") < 0:
                return None
        lines = self.data[:end].decode("utf-8", "replace").strip().split("\r\n")[1:]
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, end + 4

    def leave(self, size: int) -> bool:
        """Go past this record, which is `size` bytes long; True if the same member holds more."""
        if self.inflate is None:
            self.stream.skip(max(0, size - len(self.data)))
            return False
        if self.length:
            self.stream.skip(self.length - self.used)
            return False
        while size > len(self.data):
            size -= len(self.data)
            self.data = b""
            self.read_to(min(size, 1 << 16))
            if not self.data:
                return False
        self.data = self.data[size:]
        return bool(self.data) or self.read_to(1)


def records(source: pa.NativeFile, tests: list[tuple[str, Callable]], payloads: bool) -> Iterator[dict]:
    """The records of an archive that pass all tests, with their payload if wanted."""
    stream = _Stream(source)
    member = None  # some archives are packed as a whole, so that one member holds many records
    while member or len(stream.peek(1)):
        member = member or _Member(stream)
        found = member.head()
        if found is None:
            if member.inflate is None:
                return
            member = None
            continue
        fields, body = found
        size = int(fields.get("content-length", 0))
        row = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
        if all(test(row[column]) for column, test in tests):
            http = 0
            if fields.get("content-type", "").startswith("application/http"):
                end = member.data.find(b"\r\n\r\n", body)
                while end < 0 and len(member.data) < body + size and member.read_to(min(len(member.data) + 1024, body + size)):
                    end = member.data.find(b"\r\n\r\n", body)
                http = end + 4 - body if 0 <= end <= body + size - 4 else 0
            row["payload_bytes"] = size - http
            if row["record_type"] == "revisit":
                lines = member.data[body:body + http].decode("latin-1").lower().split("\r\n")
                row["payload_bytes"] = next((int(x.partition(":")[2]) for x in lines if x.startswith("content-length:")), None)
            if payloads:
                member.read_to(body + size)
                row["payload"] = None if row["record_type"] == "revisit" else member.data[body + http:body + size]
            yield row
        member = member if member.leave(body + size + 4) else None


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.fieldNames()
        self.tests: list[tuple[str, Callable]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            test = _test(one)
            if test:
                self.tests.append(test)
            else:
                yield one

    def partitions(self) -> list[Files]:
        groups, room = [], 0
        for path, size in files_of(self.path):
            if not groups or size > room:
                groups.append(Files([]))
                room = PARTITION_BYTES
            groups[-1].paths.append(path)
            room -= size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as source:
                for row in records(source, self.tests, "payload" in self.columns):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """The data source; its one option is the path given to load() or save()."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register_warc(spark: SparkSession) -> None:
    """Make format("warc") known to the session and let Spark hand filters to Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
