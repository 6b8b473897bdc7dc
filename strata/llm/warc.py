"""Web archives (WARC) as a Spark data source, for reading and writing.

Every record is a gzip member of its own and names its compressed length in the member's
header (the "sl" field). A reader thus decompresses a record's first bytes, parses its
headers, and skips the rest of records and payloads that the query doesn't ask for.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
    WriterCommitMessage)
from pyspark.sql.types import StructType

from strata.operators.sinks import stage
from strata.session import scratch_path

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Columns that filters are pushed down on, with the headers that they come from.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type",
           "target_uri": "warc-target-uri", "refers_to": "warc-refers-to"}
#: Archive files are closed at this size, so each gives one bounded read task.
FILE_BYTES = 128 << 20
#: Payloads below this many bytes are always stored, however often they repeat.
LEAST_REVISIT_BYTES = 1000

_HEAD_BYTES = 4096
_MEMBER = struct.Struct("<4sIBBHccHII")  # gzip header with an "sl" field: both lengths


def _write_record(out: BinaryIO, record: dict, date: str) -> None:
    """Append a response, or a revisit of one, that was served over HTTP."""
    revisit = record["record_type"] == "revisit"
    payload = b"" if revisit else record["payload"] or b""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {record['payload_bytes']}\r\n\r\n").encode()
    digest = base64.b32encode(bytes.fromhex(record["payload_digest"])).decode()
    headers = [
        "WARC/1.1", f"WARC-Type: {record['record_type']}", f"WARC-Date: {date}",
        f"WARC-Record-ID: <{record['record_id']}>", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}"]
    if record["target_uri"] is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]+", "%20",
                                                    record["target_uri"]))
    if revisit:
        headers += [f"WARC-Refers-To: <{record['refers_to']}>", "WARC-Profile: "
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    data = "\r\n".join(headers).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"
    packer = zlib.compressobj(6, wbits=-15)
    body = packer.compress(data) + packer.flush()
    out.write(_MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"s", b"l", 8,
                           _MEMBER.size + len(body) + 8, len(data) & 0xFFFFFFFF))
    out.write(body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)}


def _read_records(source: BinaryIO, wanted: list[tuple[str, frozenset]],
                  with_payload: bool) -> Iterator[dict]:
    """Records whose headers pass all ``wanted`` (header, allowed values)."""
    position = 0
    while True:
        source.seek(position)
        start = source.read(_HEAD_BYTES)
        if not start:
            return
        skip = None
        if start[3:4] == b"\x04" and start[12:14] == b"sl":
            skip = position + _MEMBER.unpack(start[:_MEMBER.size])[8]
        unpacker = zlib.decompressobj(31)
        data = unpacker.decompress(start, _HEAD_BYTES)

        def more(least: int, data: bytes = data) -> bytes:
            parts, size = [data], len(data)
            while size < least and not unpacker.eof:
                packed = unpacker.unconsumed_tail or source.read(1 << 16)
                if not packed:
                    raise EOFError("the archive ends within a record")
                parts.append(unpacker.decompress(packed, 1 << 20))
                size += len(parts[-1])
            return b"".join(parts)

        while b"\r\n\r\n" not in data and not unpacker.eof:
            data = more(len(data) + 1, data)
        head, _, block = data.partition(b"\r\n\r\n")
        headers = _headers(head)
        if all(headers.get(name, "").strip("<>") in values for name, values in wanted):
            length = int(headers["content-length"])
            while b"\r\n\r\n" not in block and len(block) < length:
                block = more(len(block) + 1, block)
            is_http = headers.get("content-type", "").startswith("application/http")
            http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
            size = length - (len(http) + 4 if is_http else 0)
            stored = headers["warc-type"] != "revisit"
            if with_payload and stored:
                payload = more(size, payload)[:size]
            _, _, digest = headers.get("warc-payload-digest", "").rpartition(":")
            yield {
                "record_id": headers["warc-record-id"].strip("<>"),
                "record_type": headers["warc-type"], "target_uri": headers.get("warc-target-uri"),
                "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
                "payload_digest": (base64.b32decode(digest).hex() if len(digest) == 32
                                   else digest.lower() or None),
                "payload_bytes": size if stored else int(_headers(http).get("content-length", 0)),
                "payload": payload if with_payload and stored else None}
        if skip is None:
            while not unpacker.eof:
                data = more(1, b"")
            source_at = source.tell() - len(unpacker.unused_data)
            skip = source_at
        position = skip


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder; Hadoop's names for S3 paths are accepted."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


class _File(InputPartition):
    def __init__(self, path: str) -> None:
        self.path = path


class _Written(WriterCommitMessage):
    def __init__(self, paths: list[str]) -> None:
        self.paths = paths


class WarcReader(DataSourceReader):
    """One partition per file; comparisons of header columns with constants are pushed down."""

    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.schema = path, schema
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for given in filters:
            header = HEADERS.get(given.attribute[0]) if isinstance(given, (EqualTo, In)) else None
            if header:
                values = [given.value] if isinstance(given, EqualTo) else given.value
                self.wanted.append((header, frozenset(values)))
            else:
                yield given

    def partitions(self) -> Sequence[InputPartition]:
        files, root = _file_system(self.path)
        found = files.get_file_info(fs.FileSelector(root))
        return [_File(info.path) for info in sorted(found, key=lambda info: info.path)
                if info.is_file and info.path.endswith(".warc.gz")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        names = self.schema.fieldNames()
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])
        if not isinstance(partition, _File):  # there are no files
            return
        files, _ = _file_system(self.path)
        rows, size = [], 0
        with files.open_input_file(partition.path) as source:
            for record in _read_records(source, self.wanted, "payload" in names):
                rows.append({name: record[name] for name in names})
                size += 200 + len(record["payload"] or b"")
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; they take part only once the whole job succeeds."""

    def __init__(self, path: str, date: str) -> None:
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = _file_system(self.path)
        files.create_dir(root)
        paths, out = [], None
        for batch in iterator:
            for row in range(len(batch)):
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"{root}/{uuid.uuid4().hex}.pending")
                    out = files.open_output_stream(paths[-1], compression=None)
                _write_record(out, batch.slice(row, 1).to_pylist()[0], self.date)
        if out:
            out.close()
        return _Written(paths)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, _ = _file_system(self.path)
        for path in (path for message in messages if message for path in message.paths):
            files.move(path, path.removesuffix(".pending") + ".warc.gz")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Files of a failed job keep their ``.pending`` name, which no reader looks at."""


class WarcDataSource(DataSource):
    """``format("warc")``: a folder of archives at the option ``path``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        return WarcWriter(self.options["path"], self.options.get("date", date))


def read_archives(spark: SparkSession, path: str, columns: Sequence[str] = ()) -> DataFrame:
    """The records of all archives in a folder; payloads only if ``columns`` has them or is empty.

    A revisit has its original's digest and size, but no payload.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    fields = [field for field in SCHEMA.split(", ") if not columns or field.split()[0] in columns]
    return spark.read.format("warc").schema(", ".join(fields)).load(path)


def write_archives(records: DataFrame, path: str) -> None:
    """Write records with the columns of SCHEMA to new archives in a folder."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write a record per page to archives in ``path``, storing equal payloads once.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. The payload is the
    source in UTF-8; null gives an empty one. Of pages with equal payloads of at least
    LEAST_REVISIT_BYTES, the one with the largest ``page_id`` is stored and the others are
    revisits of it. Rows that repeat that id are all stored, as are rows without an id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digest = F.unhex(F.sha1(payload)).alias("digest")
    keys, _ = stage(pages.select("page_id", digest, F.length(payload).alias("size"))
                    .where(F.col("size") >= LEAST_REVISIT_BYTES), "page-digests")
    stored = keys.groupBy("digest").agg(F.max("page_id").alias("stored_id"),
                                        F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = (keys.join(stored, "digest").where("page_id < stored_id")
                .select("page_id", "digest", "stored_id").distinct())
    urn = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(column.cast("string"), F.lit("")))
    revisited = F.col("stored_id").isNotNull()
    sources = pages.select("page_id", "url", "html", digest)
    write_archives(sources.join(revisits, ["page_id", "digest"], "left").select(
        urn(F.col("page_id")).alias("record_id"),
        F.when(revisited, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisited, urn(F.col("stored_id"))).alias("refers_to"),
        F.lower(F.hex("digest")).alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"),
        F.when(~revisited, payload).alias("payload")), path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What ``archive_pages`` stored: a row per record, read from the headers alone."""
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    columns = ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes"]
    return read_archives(spark, path, columns).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new shared folder and list the records found there."""
    path = scratch_path(pages.sparkSession, "archives")
    archive_pages(pages, path)
    return archived_pages(pages.sparkSession, path)
