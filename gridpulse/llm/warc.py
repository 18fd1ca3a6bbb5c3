"""Web archives (WARC 1.1) as a Spark data source.

Every record is a gzip member of its own. The writer notes the member's
length in the gzip header, so the reader inflates the record's headers, tests
the pushed predicates on them, and jumps over payloads that nobody wants.
Archives from other tools lack that note; their members are inflated to find
the next one, but unwanted payloads are not decoded either.

A write lists its finished files in a manifest, which makes them visible;
files of failed or repeated tasks are never read. Without a manifest every
``.warc.gz`` file of the folder is read.

Defined results: a null payload is an empty one; line breaks in header values
become blanks; null headers are left out and read back as null.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

from ..session import cut_lineage
from ..sources.files import open_store

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
MANIFEST = "_files-"
FILE_BYTES = 128 << 20
FIRST_BYTES = 2048
BATCH_BYTES = 8 << 20
#: Fixed gzip header with an extra field: id "sl", 8 bytes, member and content length.
MEMBER_HEAD = struct.Struct("<4sIBBH2sHII")


def gzip_member(content: bytes, level: int) -> bytes:
    pack = zlib.compressobj(level, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = pack.compress(content) + pack.flush()
    length = MEMBER_HEAD.size + len(body) + 8
    head = MEMBER_HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, length, len(content) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def record_bytes(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{k}: {' '.join(v.splitlines())}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def page_record(row: dict) -> bytes:
    """Record of one captured page; a revisit keeps the HTTP headers and leaves out the payload."""
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {name: row[column] for column, name in HEADERS.items()}
    headers["WARC-Profile"] = REVISIT_PROFILE if revisit else None
    headers["Content-Type"] = "application/http; msgtype=response"
    return record_bytes(headers, http if revisit else http + payload)


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is the version or status."""
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


@dataclass
class Files(WriterCommitMessage):
    paths: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.path, self.level = options["path"], int(options.get("level", "1"))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Files:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        paths, out, size = [], None, 0
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if out is None or size >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                        out = store.open_output_stream(paths[-1], compression=None)
                        info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": row["date"]}
                        size = out.write(gzip_member(record_bytes(info, b"format: WARC File Format 1.1\r\n"), self.level))
                    size += out.write(gzip_member(page_record(row), self.level))
        finally:
            if out is not None:
                out.close()
        return Files(paths)

    def commit(self, messages: list[Files | None]) -> None:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([p.rpartition("/")[2] for m in messages if m for p in m.paths]).encode())

    def abort(self, messages: list[Files | None]) -> None:
        """Remove the files that tasks of this write report; without a manifest entry none would be read."""
        store, _ = open_store(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.delete_file(path)


class ArchiveFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


class ArchiveReader(DataSourceReader):
    """One partition per file; ``payload=false`` leaves payloads undecoded and null.

    Pushed predicates are tested on headers before a payload is decoded.
    """

    def __init__(self, options: dict[str, str]):
        self.path, self.payload = options["path"], options.get("payload", "true") == "true"
        self.wanted: list[tuple[str, type, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], type(f), f.value))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, folder = open_store(self.path)
        names = {f.base_name for f in store.get_file_info(fs.FileSelector(folder))}
        manifests = [n for n in names if n.startswith(MANIFEST)]
        if manifests:
            names = set()
            for manifest in manifests:
                with store.open_input_stream(f"{folder}/{manifest}") as listed:
                    names.update(json.loads(listed.read()))
        return [ArchiveFile(f"{folder}/{n}") for n in sorted(names) if n.endswith(".warc.gz")]

    def _matches(self, row: dict) -> bool:
        for column, kind, value in self.wanted:
            found = row[column]
            if found is None or not (found == value if kind is EqualTo else found in value if kind is In else found.startswith(value)):
                return False
        return True

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(self.path)
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in SCHEMA.split(", "))])
        rows, size = [], 0
        with store.open_input_file(partition.path) as source:
            for row in self._records(source):
                rows.append(row)
                size += 300 + len(row["payload"] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, source: pa.NativeFile) -> Iterator[dict]:
        start, end = 0, source.size()
        while start < end:
            source.seek(start)
            raw = source.read(FIRST_BYTES)
            noted = MEMBER_HEAD.unpack_from(raw) if raw[3] & 4 and raw[12:14] == b"sl" else None
            inflate = zlib.decompressobj(zlib.MAX_WBITS | 16)
            content = inflate.decompress(raw)

            def more(inflate=inflate) -> bytes:
                if inflate.eof:
                    return b""
                chunk = source.read(1 << 16)
                if not chunk:
                    raise EOFError("the archive ends within a record")
                return inflate.decompress(chunk)

            while b"\r\n\r\n" not in content and not inflate.eof:
                content += more()
            head, _, block = content.partition(b"\r\n\r\n")
            fields = parse_headers(head)
            row = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
            row |= {"payload_length": None, "payload": None}
            if self._matches(row):
                length = int(fields["content-length"])
                is_http = fields.get("content-type", "").startswith("application/http")
                while is_http and b"\r\n\r\n" not in block and len(block) < length and not inflate.eof:
                    block += more()
                http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
                skipped = len(http) + 4 if is_http else 0
                stored = length - skipped
                row["payload_length"] = int(parse_headers(http).get("content-length", stored)) if is_http else stored
                if self.payload and row["record_type"] != "revisit":
                    parts, have = [payload], len(payload)
                    while have < stored and not inflate.eof:
                        parts.append(more())
                        have += len(parts[-1])
                    row["payload"] = b"".join(parts)[:stored]
                yield row
            if noted:
                start += noted[7]
            else:
                while not inflate.eof:
                    more()
                start = source.tell() - len(inflate.unused_data)



class WarcDataSource(DataSource):
    """Format ``warc``; options ``path``, ``payload`` and ``level`` (of compression)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> ArchiveReader:
        return ArchiveReader(dict(self.options))

    def writer(self, schema: object, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(dict(self.options))


def enable(spark: SparkSession) -> None:
    """Make the format known to a session, with filter pushdown for Python sources.

    That setting is off by default; it changes nothing for sources that take no filters.
    """
    spark.conf.set(PUSHDOWN, "true")
    try:
        spark.dataSource.register(WarcDataSource)
    except AnalysisException as error:
        if error.getCondition() != "DATA_SOURCE_ALREADY_EXISTS":
            raise


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of a folder of archives; filters on headers reach the reader."""
    enable(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_archives(records: DataFrame, path: str) -> None:
    """Write rows with the columns of the format, but for ``payload_length``, as archives."""
    enable(records.sparkSession)
    columns = ["record_id", "record_type", "target_uri", "date", "refers_to", "payload_digest", F.lit(None).cast("long").alias("payload_length"), "payload"]
    records.select(*columns).write.format("warc").mode("append").save(path)


def base32(hexadecimal: Column) -> Column:
    @F.pandas_udf("string")
    def convert(digests: pd.Series) -> pd.Series:
        return digests.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode(), na_action="ignore")

    return convert(hexadecimal)


def mark_revisits(pages: DataFrame, id_col: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest``, ``record_type`` and ``refers_to`` (an id).

    Of the pages with equal payloads of at least ``min_bytes`` bytes the one
    with the largest id is the response, and those with smaller ids revisit
    it. Pages without an id are responses.
    """
    digested = pages.withColumn("_sha1", F.sha1(F.coalesce(payload, F.lit(b""))))
    long_enough = F.coalesce(F.octet_length(payload), F.lit(0)) >= min_bytes
    repeated = digested.where(long_enough).groupBy("_sha1").agg(F.max(id_col).alias("_latest"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    joined = digested.join(repeated, "_sha1", "left")
    refers_to = F.when(F.col(id_col) < F.col("_latest"), F.col("_latest"))
    return joined.select(
        *pages.columns,
        F.concat(F.lit("sha1:"), base32("_sha1")).alias("payload_digest"),
        F.when(refers_to.isNull(), "response").otherwise("revisit").alias("record_type"),
        refers_to.alias("refers_to"),
    )


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits with the length and SHA-1 of the payload bytes that the archives hold.

    What the headers say of a payload is not trusted. A revisit has the values
    of the response it refers to, and nulls if that is not in the folder. If
    several responses share that id, the one announced with the revisit's own
    digest counts.
    """
    records = read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))
    measured = cut_lineage(
        records.select(
            "record_id",
            "record_type",
            "refers_to",
            F.col("payload_digest").alias("_noted"),
            F.octet_length("payload").cast("long").alias("payload_length"),
            F.sha1("payload").alias("_sha1"),
        )
    )
    responses, revisits = (measured.where(F.col("record_type") == kind) for kind in ("response", "revisit"))
    originals = (
        responses.groupBy(F.col("record_id").alias("refers_to"), "_noted")
        .agg(F.min(F.struct("payload_length", "_sha1")).alias("_original"))
        .select("refers_to", "_noted", "_original.*")
    )
    followed = revisits.drop("payload_length", "_sha1").join(originals, ["refers_to", "_noted"], "left")
    digest = F.when(F.col("_sha1").isNotNull(), F.concat(F.lit("sha1:"), base32("_sha1")))
    return responses.unionByName(followed).select("record_id", "record_type", "refers_to", "payload_length", digest.alias("payload_digest"))
