"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans one partition per piece of a file, checks
record types and other headers before it touches a payload, and inflates only
the payloads that are asked for. ``df.write.format("warc")`` writes one file
per task, each record a gzip member of its own, as the format prescribes. The
member's header says how long it is, so a reader can step over it; archives
from elsewhere lack that and are read through; plain ``.warc`` files are read too.

Every write adds a list of its files to the folder. It appears only when all
tasks have ended well, and readers go by these lists, so what a lost task left
behind never counts.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tenantflow.llm.storage import stored

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")

#: The header that holds each column.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}

#: How the names of lists of files begin.
FILES = "_files"

#: What makes a revisit one: its payload has the digest of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Names the headers whose values are percent-encoded, since they hold characters that a header can't.
ENCODED = "X-Percent-Encoded"

_UNFIT = re.compile(r"[\x00-\x1F\x7F]|^ | \Z")

#: A file can be split where a record starts, about every so many bytes.
SPLIT_BYTES = 32 << 20

_EXTRA = struct.Struct("<2sHII")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, which may be a URI, and the path in it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def header_lines(headers: dict[str, str]) -> list[str]:
    """Headers as lines; values with line breaks and the like are encoded, so that they come back unchanged."""
    unfit = [name for name, value in headers.items() if _UNFIT.search(value)]
    encode = lambda value: re.sub(f"%|{_UNFIT.pattern}", lambda found: f"%{ord(found[0]):02X}", value)
    lines = [f"{name}: {encode(value) if name in unfit else value}" for name, value in headers.items()]
    return [*lines, f"{ENCODED}: {' '.join(unfit)}"] if unfit else lines


def pack_record(headers: dict[str, str], payload: bytes) -> bytes:
    """One record as a gzip member whose extra field holds its packed and its full length."""
    lines = header_lines(headers)
    block = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(payload)}", "", ""]).encode() + payload + b"\r\n\r\n"
    squeeze = zlib.compressobj(4, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = squeeze.compress(block) + squeeze.flush()
    size = 12 + _EXTRA.size + len(packed) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", _EXTRA.size) + _EXTRA.pack(b"sl", 8, size, len(block))
    return head + packed + struct.pack("<II", zlib.crc32(block), len(block) & 0xFFFFFFFF)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    found = {name.strip(" \t").lower(): value.strip(" \t") for name, _, value in (line.partition(":") for line in lines if line)}
    return found | {name: unquote(found[name]) for name in found.get(ENCODED.lower(), "").lower().split() if name in found}


def read_plain_record(file: pa.NativeFile, data: bytes, wanted: Callable[[dict[str, str]], bool],
                      payloads: bool) -> tuple[int, dict[str, str] | None, bytes | None]:
    """An uncompressed record that begins with ``data``: its length, and its headers and payload if ``wanted``."""
    while b"\r\n\r\n" not in data and (more := file.read(1 << 14)):
        data += more
    head, _, body = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    size = int(headers.get("content-length", 0))
    length = len(head) + 4 + size + 4
    if not wanted(headers):
        return length, None, None
    if payloads and len(body) < size:
        body += file.read(size - len(body))
    return length, headers, body[:size] if payloads else None


def read_records(file: pa.NativeFile, start: int, end: int, wanted: Callable[[dict[str, str]], bool],
                 payloads: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """The records that start from ``start`` to before ``end`` and whose headers ``wanted`` accepts."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(1 << 14)
        if not data:
            return
        if data[:2] != b"\x1f\x8b":
            length, headers, body = read_plain_record(file, data, wanted, payloads)
            at += length
            if headers is not None:
                yield headers, body
            continue
        length = 0
        if data[3:4] == b"\x04" and data[12:14] == b"sl":
            length = _EXTRA.unpack_from(data, 12)[2]
        inflate, ready = zlib.decompressobj(zlib.MAX_WBITS | 16), b""
        while b"\r\n\r\n" not in ready and data:  # only as far as the headers go
            ready += inflate.decompress(data, 1 << 12)
            data = inflate.unconsumed_tail or (b"" if inflate.eof else file.read(1 << 14))
        head, _, body = ready.partition(b"\r\n\r\n")
        headers = _headers(head)
        size, take = int(headers.get("content-length", 0)), wanted(headers)
        if not length or take and payloads:
            parts, have = [body], len(body)
            while not inflate.eof and (data or (data := file.read(1 << 16))):
                parts.append(inflate.decompress(data))
                data = inflate.unconsumed_tail
                have += len(parts[-1])
            body = b"".join(parts)[:size] if take and payloads else b""
        at = at + length if length else file.tell() - len(inflate.unused_data)
        if take:
            yield headers, body if payloads else None


@dataclass
class Piece(InputPartition):
    path: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.payloads = options.get("payload", "true").lower() != "false"
        self.accepted: list[tuple[str, set[str]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take on equality and membership tests of headers; Spark applies the rest."""
        for test in filters:
            name = test.attribute[0] if isinstance(test, (EqualTo, In)) and len(test.attribute) == 1 else None
            if name in HEADERS and name != "payload_bytes":
                values = test.value if isinstance(test, In) else [test.value]
                self.accepted.append((HEADERS[name].lower(), {str(value) for value in values}))
            else:
                yield test

    def partitions(self) -> Sequence[InputPartition]:
        store, root = _store(self.path)
        if store.get_file_info(root).type == fs.FileType.File:
            return [Piece("", 0, store.get_file_info(root).size)]
        found = store.get_file_info(fs.FileSelector(root))
        lists = [info.path for info in found if info.base_name.startswith(FILES)]
        if lists:
            listed = []
            for path in lists:
                with store.open_input_stream(path) as file:
                    listed += json.loads(file.read())
            return [Piece(name, start, end) for name, edges in listed for start, end in zip(edges[:-1], edges[1:], strict=True)]
        return [Piece(info.base_name, 0, info.size) for info in found if info.base_name.endswith((".warc.gz", ".warc"))]

    def read(self, partition: Piece) -> Iterator[pa.RecordBatch]:
        store, root = _store(self.path)
        rows, held = [], 0
        schema = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.string()) for name in HEADERS]
                           + [("payload", pa.binary())])
        with store.open_input_file(f"{root}/{partition.path}".rstrip("/")) as file:
            wanted = lambda headers: all(headers.get(name) in values for name, values in self.accepted)
            for headers, payload in read_records(file, partition.start, partition.end, wanted, self.payloads):
                row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
                row["payload_bytes"] = int(row["payload_bytes"] or headers.get("content-length", 0))
                rows.append(row | {"payload": payload})
                held += len(payload or b"") + 200
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


@dataclass
class Written(WriterCommitMessage):
    name: str
    edges: list[int]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        name, edges, at = f"{uuid.uuid4().hex}.warc.gz", [0], 0
        written_at = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in iterator:
                for row in batch.to_pylist():
                    headers = {name: str(row[column]) for column, name in HEADERS.items() if row.get(column) is not None}
                    headers["WARC-Date"] = written_at
                    if row["record_type"] == "revisit":
                        headers["WARC-Profile"] = REVISIT_PROFILE
                    record = pack_record(headers, row["payload"] or b"")
                    if at - edges[-1] >= SPLIT_BYTES:
                        edges.append(at)
                    file.write(record)
                    at += len(record)
        return Written(name, [*edges, at] if at else [0])

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{FILES}-{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps([[done.name, done.edges] for done in messages if done]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, root = _store(self.path)
        for done in filter(None, messages):
            store.delete_file(f"{root}/{done.name}")


class WarcDataSource(DataSource):
    """Options: ``payload`` (``false``: leave payloads packed and return NULL)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added; write to a new folder")
        return WarcWriter(self.options)


def with_revisits(pages: DataFrame, *, least_bytes: int = 100, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Pages as records to write; of equal payloads only the first is stored.

    Of pages with the same payload of ``least_bytes`` or more, the one with the
    smallest id is the response and the others revisit it; rows that repeat
    that id are responses too. Smaller payloads are always stored. A NULL page
    is an empty payload.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.length("payload").cast("long"))
    shared = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("met")).where("met > 1").select("digest", "first")
    rows = rows.join(stored(shared, "revisits"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    return rows.select(
        name("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, name("first")).alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let it take on filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
