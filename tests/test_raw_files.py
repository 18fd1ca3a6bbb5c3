"""Raw files: manifests, report dumps and text encodings. All contents are made up for the test."""

from __future__ import annotations

import hashlib
import json

import pytest
from gridpulse.plans.air import MissingHoursError, require_complete_hours
from gridpulse.sources import files, raw


def test_large_files_are_hashed_in_pieces(tmp_path, monkeypatch):
    monkeypatch.setattr(files, "READ_BYTES", 1000)
    (tmp_path / "large").write_bytes(bytes(range(256)) * 100)
    assert files.sha256_of(f"file://{tmp_path}/large") == hashlib.sha256(bytes(range(256)) * 100).hexdigest()
    assert [files.store_uri(p) for p in ("s3a://bucket/key", "hdfs://host/key", "file:/key")] == ["s3://bucket/key", "hdfs://host/key", "/key"]


def test_air_report_rows_and_station_names(spark, tmp_path):
    lines = ["hourly report", "time,,PM10", ",,ug/m3", "2025-01-01 01:00,,5.5,,6,,0.1,,0.2,,0.3,,", "2025-01-01 02:00,,x,,,,,,,,1,,2"]
    (tmp_path / "가온동 역(road) 2025+.csv").write_text("\n".join(lines))
    rows = raw.read_air_reports(spark, str(tmp_path)).orderBy("measured_text").collect()
    assert [tuple(r)[2:] for r in rows] == [("2025-01-01 01:00", 5.5, 6.0, 0.1, 0.2, 0.3, None), ("2025-01-01 02:00", None, None, None, None, 1.0, 2.0)]
    assert {(r.station_name, r.source_file) for r in rows} == {("가온동 역", "가온동 역(road) 2025+.csv")}


def test_each_csv_in_its_own_encoding(spark, tmp_path):
    for name, encoding in (("a", "utf-8"), ("b", "cp949")):
        (tmp_path / f"{name}.csv").write_bytes(f"place,file\n중앙로 1,{name}\n".encode(encoding))
    (tmp_path / "c.csv").write_bytes(b"place,file\n\xff\xff\xff,c\n")
    with pytest.warns(UserWarning, match="skipped 1 files"):
        rows = raw.read_csv_any_encoding(spark, str(tmp_path)).collect()
    assert sorted((r.file, r.place) for r in rows) == [("a", "중앙로 1"), ("b", "중앙로 1")]


def test_encodings_are_judged_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw, "READ_BYTES", 5)
    text = "가온로 1\n\n중앙시장 앞 긴 줄 하나 둘 셋\n끝"
    contents = {"a": text.encode(), "b": text.encode("cp949"), "c": b"", "d": text.encode() + b"\xff\xff", "e": (text + "\n").encode("cp949")}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        for size in (1, 3, 7, 11, 100):
            parts = [b"".join(raw.lines_from(str(tmp_path / name), i, i + size)) for i in range(0, max(len(content), 1), size)]
            assert b"".join(parts) == content
            assert all(part.endswith(b"\n") for part in parts if part and not content.endswith(part))
    for size in (4, 1000):
        found = {r.path[-1]: r.encoding for r in raw.detect_encodings(spark, str(tmp_path), split_bytes=size).collect()}
        assert found == {"a": "UTF-8", "b": "MS949", "d": None, "e": "MS949"}
    with pytest.raises(ValueError, match="in parts"):
        raw.detect_encodings(spark, str(tmp_path), ["UTF-16"])


def test_builds_refuse_stations_with_missing_hours(spark):
    full = spark.createDataFrame([(1, 5, h) for h in range(24)], "station_code long, analysis_month int, hour_of_day int")
    require_complete_hours(full)
    with pytest.raises(MissingHoursError, match=r"station 1 month 5 hours \[7\]"):
        require_complete_hours(full.where("hour_of_day <> 7"))
