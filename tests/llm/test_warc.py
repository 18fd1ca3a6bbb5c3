"""Archives: round trip, predicates on headers, files of other writers."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridpulse.llm import warc


@pytest.fixture
def archive(spark, tmp_path):
    rows = [(1, "http://a/\nx", b"same"), (2, "http://b/", b"same"), (3, None, None), (4, "http://a/4", b"\r\n\r\n" * 60_000), (None, "http://c/", b"same"), (2, "http://b/", b"same")]
    pages = spark.createDataFrame(rows, "id long, url string, payload binary")
    marked = warc.mark_revisits(pages, "id", "payload")
    records = marked.select(
        F.col("id").cast("string").alias("record_id"), "record_type", F.col("url").alias("target_uri"), F.lit("2025-01-01T00:00:00Z").alias("date"),
        F.col("refers_to").cast("string").alias("refers_to"), "payload_digest", "payload",
    )
    path = str(tmp_path / "archive")
    warc.write_archives(records, path)
    (tmp_path / "archive" / "left-by-a-lost-task.warc.gz").write_bytes(b"not an archive")
    return path


def test_round_trip(spark, archive):
    rows = {(r.record_id, r.target_uri): r for r in warc.read_archives(spark, archive).where("record_type <> 'warcinfo'").collect()}
    first = rows["1", "http://a/ x"]
    assert (first.record_type, first.refers_to, first.payload, first.payload_length) == ("revisit", "2", None, 4)
    assert bytes(rows["2", "http://b/"].payload) == b"same" and rows["2", "http://b/"].refers_to is None
    assert bytes(rows["3", None].payload) == b"" and rows["3", None].payload_digest == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert bytes(rows["4", "http://a/4"].payload) == b"\r\n\r\n" * 60_000
    assert rows[None, "http://c/"].record_type == "response"
    assert gzip.decompress(b"".join(open(f"{archive}/{n}", "rb").read() for n in _files(archive))).count(b"WARC/1.1") >= 7


def _files(archive):
    import json
    import os

    return [n for m in os.listdir(archive) if m.startswith("_files-") for n in json.load(open(f"{archive}/{m}"))]


def test_header_predicates_reach_the_reader(spark, archive):
    found = warc.read_archives(spark, archive, payload=False).where(F.col("record_type").isin("response", "revisit") & F.col("target_uri").startswith("http://a/"))
    assert sorted((r.record_id, r.payload, r.payload_length) for r in found.collect()) == [("1", None, 4), ("4", None, 240_000)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "StartsWith" not in plan.split("BatchScan")[0]


def test_reads_plain_gzip_members_and_min_bytes(spark, tmp_path):
    # Made-up archive without length notes in its gzip headers.
    records = [warc.record_bytes({"WARC-Type": kind, "WARC-Record-ID": kind}, kind.encode() * 9000) for kind in ("metadata", "resource")]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = warc.read_archives(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [(r.record_type, bytes(r.payload)) for r in rows] == [("metadata", b"metadata" * 9000), ("resource", b"resource" * 9000)]
    twins = spark.createDataFrame([(1, b"xy"), (2, b"xy")], "id long, payload binary")
    assert {r.record_type for r in warc.mark_revisits(twins, "id", "payload", min_bytes=3).collect()} == {"response"}
    assert warc.mark_revisits(twins.limit(0), "id", "payload").collect() == []


def test_digests_come_from_the_bytes_read(spark, archive, tmp_path):
    sha1 = lambda payload: "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    found = sorted(((r.record_id, r.record_type, r.payload_length, r.payload_digest) for r in warc.read_digests(spark, archive).collect()), key=str)
    same, long = (4, sha1(b"same")), b"\r\n\r\n" * 60_000
    assert found == sorted(
        [("1", "revisit", *same), ("2", "response", *same), ("2", "response", *same), ("3", "response", 0, sha1(b"")), ("4", "response", len(long), sha1(long)), (None, "response", *same)],
        key=str,
    )
    # Made-up archive whose payload was damaged after its headers were written.
    row = {"record_id": "a", "record_type": "response", "target_uri": None, "date": None, "refers_to": None, "payload_digest": sha1(b"whole"), "payload": b"whole"}
    revisits = [row | {"record_id": i, "record_type": "revisit", "refers_to": to} for i, to in (("b", "a"), ("c", "gone"))]
    content = [warc.page_record(row).replace(b"whole", b"whale"), *map(warc.page_record, revisits)]
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "x.warc.gz").write_bytes(b"".join(warc.gzip_member(c, 1) for c in content))
    found = {r.record_id: (r.payload_length, r.payload_digest) for r in warc.read_digests(spark, str(tmp_path / "damaged")).collect()}
    assert found == {"a": (5, sha1(b"whale")), "b": (5, sha1(b"whale")), "c": (None, None)}
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "x.warc.gz").write_bytes(warc.gzip_member(warc.page_record(row | {"payload": random.Random(1).randbytes(9000)}), 1)[:5000])
    with pytest.raises(Exception, match="the archive ends within a record"):
        warc.read_digests(spark, str(tmp_path / "cut"))
