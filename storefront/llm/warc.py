"""WARC archives as a Spark data source, for reading and writing.

Reading plans one partition per archive file.  Each record's headers are parsed first;
conditions on the record type and on other header columns are applied to them, and the
payload of a record that fails, or a payload that the query doesn't ask for, is passed over.
In plain files, and in compressed ones whose records state their size, as this writer's do,
it isn't even unpacked; other compressed files can only be unpacked from start to end.

Any archive can be read: a file, or a folder with ``.warc`` and ``.warc.gz`` files.  The
payload is the body of an HTTP message and the whole block of other records; a revisit has
none.  Bodies stay as they were stored, in chunks or compressed if the server sent them so.

Writing makes one compressed file per task, each record a gzip member of its own, and lists
the files of tasks that were committed, so what a lost or repeated task left behind is never
read.

    spark.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").option("payload", "false").load(folder)

Folders may be on any store that pyarrow opens by its address.  A null payload is written
as an empty one; repeated rows become repeated records; an empty folder has no records.
"""

from __future__ import annotations

import gzip
import json
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from io import BufferedReader
from struct import pack, unpack
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, IsNotNull,
    IsNull, WriterCommitMessage,
)
from pyspark.sql.types import Row, StructType

# Columns, and the header that each is kept in.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_bytes": "X-Payload-Bytes",
}

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "refers_to string, payload_bytes string, payload binary")

LIST_PREFIX = "committed-"

# Files of this writer, which count only if they are listed.
FILE_PREFIX = "written-"

# Bytes unpacked at a time until all headers are there.
HEAD_BYTES = 2048

# Bytes asked for at a time from the store.
READ_BYTES = 1 << 20


def opened(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path in it."""
    return fs.FileSystem.from_uri(address if "://" in address or address.startswith("file:")
                                  else f"file://{address}")


@dataclass
class ArchiveFile(InputPartition):
    name: str


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType, payload: bool) -> None:
        self.folder = folder
        self.columns = schema.names
        self.payload = payload
        self.wanted: list[tuple[str, set | None, bool]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            column = condition.attribute[0] if getattr(condition, "attribute", None) else None
            if column in HEADERS and isinstance(condition, EqualTo):
                self.wanted.append((column, {condition.value}, False))
            elif column in HEADERS and isinstance(condition, In):
                self.wanted.append((column, set(condition.value), False))
            elif column in HEADERS and isinstance(condition, IsNotNull | IsNull):
                self.wanted.append((column, None, isinstance(condition, IsNull)))
            else:
                yield condition

    def partitions(self) -> Sequence[InputPartition]:
        store, path = opened(self.folder)
        if store.get_file_info(path).type == fs.FileType.File:
            return [ArchiveFile(path)]
        names: list[str] = []
        for entry in store.get_file_info(fs.FileSelector(path)):
            if entry.base_name.startswith(LIST_PREFIX):
                with store.open_input_stream(entry.path) as file:
                    names += json.loads(file.read())
            elif entry.base_name.endswith((".warc", ".warc.gz")) and not entry.base_name.startswith(FILE_PREFIX):
                names.append(entry.base_name)
        return [ArchiveFile(f"{path}/{name}") for name in sorted(names)]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        # Spark passes no partition if there are none.
        if partition is None:
            return
        store, _ = opened(self.folder)
        with store.open_input_file(partition.name) as raw, BufferedReader(raw, READ_BYTES) as file:
            for headers, block in stored_records(file):
                values = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                if self._fits(values):
                    if self.payload:
                        values["payload"] = payload(headers, block)
                    yield tuple(values.get(c) for c in self.columns)

    def _fits(self, values: dict[str, str | None]) -> bool:
        return all((values[column] in among) if among is not None else (values[column] is None) == null
                   for column, among, null in self.wanted)


def payload(headers: dict[str, str], block: Callable[[], bytes]) -> bytes | None:
    """What a record carries, without the headers of an HTTP message."""
    kind = headers.get("warc-type")
    if kind == "revisit":
        return None
    http = headers.get("content-type", "application/http" if kind in ("response", "request") else "")
    return block().partition(b"\r\n\r\n")[2] if http.lower().startswith("application/http") else block()


def stored_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """The headers of each record, by lower-case name, and a function that reads its block, to
    be called before the next record is asked for."""
    while start := file.read(24):
        size = member_size(start)
        if not size:
            file.seek(-len(start), 1)
            yield from _in_sequence(gzip.GzipFile(fileobj=file) if start[:2] == b"\x1f\x8b" else file)
            return
        packed, unpacker = start + file.read(size - len(start)), zlib.decompressobj(31)
        text = unpacker.decompress(packed, HEAD_BYTES)
        while b"\r\n\r\n" not in text and unpacker.unconsumed_tail:
            text += unpacker.decompress(unpacker.unconsumed_tail, HEAD_BYTES)
        head, _, begun = text.partition(b"\r\n\r\n")
        headers = parsed_headers(head.splitlines()[1:])
        yield headers, lambda: (begun + unpacker.decompress(unpacker.unconsumed_tail))[:int(headers["content-length"])]


def _in_sequence(file: BinaryIO) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """The same for a file whose records can only be found one after the other."""
    while line := file.readline():
        if line.startswith(b"WARC/"):
            lines = []
            while (line := file.readline()).strip():
                lines.append(line)
            headers = parsed_headers(lines)
            size = int(headers["content-length"])
            end = file.tell() + size
            yield headers, lambda: file.read(size)
            file.seek(end)


def parsed_headers(lines: list[bytes]) -> dict[str, str]:
    """Headers by lower-case name; a line that begins with white space goes on with the last."""
    found, name = {}, ""
    for line in lines:
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in (" ", "\t") and name:
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def member_size(start: bytes) -> int | None:
    """The size of a gzip member that states it in its extra field ``sl``."""
    if len(start) == 24 and start[:2] == b"\x1f\x8b" and start[3] & 4 and start[12:16] == b"sl\x08\x00":
        return unpack("<I", start[16:20])[0]
    return None


def gzip_member(data: bytes) -> bytes:
    """A gzip member that states its size, packed and unpacked, unless that has over 32 bits."""
    packer = zlib.compressobj(1, wbits=-15)
    body = packer.compress(data) + packer.flush()
    size = 24 + len(body) + 8
    sized = max(size, len(data)) < 1 << 32
    extra = pack("<H2sHII", 12, b"sl", 8, size, len(data)) if sized else b""
    return (pack("<4sI2s", b"\x1f\x8b\x08\x04" if sized else b"\x1f\x8b\x08\x00", 0, b"\x00\xff") + extra + body
            + pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


class WarcWriter(DataSourceWriter):
    def __init__(self, folder: str) -> None:
        self.folder = folder

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        store, path = opened(self.folder)
        store.create_dir(path)
        name = f"{FILE_PREFIX}{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for row in iterator:
                file.write(member(row.asDict()))
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, path = opened(self.folder)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{LIST_PREFIX}{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Files of a failed write are in no list, so there is nothing to take back."""


def member(record: dict) -> bytes:
    """One record as a gzip member.  A revisit has no payload of its own."""
    block = b""
    if record["record_type"] == "response":
        payload = bytes(record["payload"] or b"")
        block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
                 f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload
    lines = [f"{header}: {_one_line(record[column])}" for column, header in HEADERS.items()
             if record.get(column) is not None]
    lines += [f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", "Content-Type: application/http; msgtype=response"]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip_member(head + block + b"\r\n\r\n")


def _one_line(value: str) -> str:
    return " ".join(value.splitlines())


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema, self.options.get("payload", "true") == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write with mode 'append'")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with the filters it takes over."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a column in upper-case base32, as archives label payloads."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(data), start, 10), 16, 32), 8, "0")
                        for start in range(1, 41, 10)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, key: str = "page_id", uri: str = "url", html: str = "html",
            least_bytes: int = 0) -> DataFrame:
    """Records for pages: of those whose payloads are equal and have ``least_bytes`` or more,
    the one with the smallest key is a response and the others revisit it."""
    data = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    whole = pages.select(F.col(key).alias("key"), F.col(uri).alias("target_uri"), data.alias("payload"),
                         base32_sha1(data).alias("payload_digest"))
    first = (pages.select(F.col(key).alias("key"), base32_sha1(data).alias("payload_digest"),
                          F.octet_length(data).alias("size"))
             .where(F.col("size") >= least_bytes).groupBy("payload_digest").agg(F.min("key").alias("first")))
    revisit = F.col("key") != F.col("first")
    joined = whole.join(first, "payload_digest", "left")
    return joined.select(
        F.concat(F.lit("<urn:page:"), "key", F.lit(">")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri", "payload_digest",
        F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">"))).alias("refers_to"),
        F.octet_length("payload").cast("string").alias("payload_bytes"),
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"))
