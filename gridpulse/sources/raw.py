"""Readers of raw exports: CSV in legacy encodings and spreadsheet report dumps."""

from __future__ import annotations

import codecs
import warnings
from collections.abc import Iterator, Sequence
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import READ_BYTES, open_store

SPLIT_BYTES = 128 << 20
# Encodings tried in order; the first that decodes a whole file strictly wins.
# MS949 is the Java name of the Windows Korean code page (cp949).
DEFAULT_ENCODINGS = ("UTF-8", "MS949", "EUC-KR")
_PY_NAMES = {"UTF-8": "utf-8-sig", "MS949": "cp949", "EUC-KR": "euc-kr"}


def lines_from(path: str, start: int, end: int) -> Iterator[bytes]:
    """The lines of a file that begin in bytes ``start`` to ``end`` (exclusive), in pieces of bounded size."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        file.seek(max(start - 1, 0))
        begun, at = start == 0, max(start - 1, 0)
        while piece := file.read(READ_BYTES):
            if not begun:
                skipped = piece.find(b"\n") + 1
                if not skipped or at + skipped >= end:
                    if skipped or at + len(piece) >= end:
                        return
                    at += len(piece)
                    continue
                piece, at, begun = piece[skipped:], at + skipped, True
            # The last line is the one that holds byte end - 1.
            last = piece.find(b"\n", max(end - 1 - at, 0))
            if last >= 0:
                yield piece[: last + 1]
                return
            yield piece
            at += len(piece)


def decodable(path: str, start: int, end: int, encodings: Sequence[str]) -> list[bool]:
    """Whether each encoding decodes the lines that begin in this part of the file."""
    decoders = {}
    for name in encodings:
        try:
            decoders[name] = codecs.getincrementaldecoder(_PY_NAMES.get(name, name))("strict")
        except LookupError:
            continue
    for piece in chain(lines_from(path, start, end), [b""]):
        for name, decoder in list(decoders.items()):
            try:
                decoder.decode(piece, final=not piece)
            except UnicodeDecodeError:
                del decoders[name]
    return [name in decoders for name in encodings]


def detect_encodings(
    spark: SparkSession, paths: str | Sequence[str], encodings: Sequence[str] = DEFAULT_ENCODINGS, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """(path, encoding) per file with content: first encoding that decodes all of it strictly; null if none.

    Large files are judged in parts, by many tasks. Parts end at line ends, as
    a line feed is never part of a longer character in these encodings (it
    can be in UTF-16 and UTF-32, which are therefore no choice here).
    """
    order = list(encodings)
    if wide := [name for name in order if codecs.lookup(_PY_NAMES.get(name, name)).name.startswith(("utf-16", "utf-32"))]:
        raise ValueError(f"cannot judge {wide} in parts")

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [decodable(path, start, start + split_bytes, order) for path, start in zip(b["path"], b["start"], strict=True)]
            yield pd.DataFrame({"path": b["path"], "fits": found})

    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    parts = files.select("path", starts.alias("start")).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    verdicts = parts.mapInPandas(judge, "path string, fits array<boolean>").groupBy("path")
    fits = verdicts.agg(*[F.every(F.col("fits")[i]).alias(f"_{i}") for i in range(len(order))])
    return fits.select("path", F.coalesce(*[F.when(F.col(f"_{i}"), name) for i, name in enumerate(order)]).alias("encoding"))


def read_csv_any_encoding(
    spark: SparkSession,
    paths: str | Sequence[str],
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
    header: bool = True,
) -> DataFrame:
    """Read CSV files, each in the first encoding that decodes it strictly.

    Files are grouped by encoding (one read per encoding, not per file);
    files no encoding can decode are reported and skipped. Adds ``source_file``.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    picked = detect_encodings(spark, paths, encodings).collect()
    out = None
    for enc in encodings:
        files = [r["path"] for r in picked if r["encoding"] == enc]
        if not files:
            continue
        part = (
            spark.read.option("header", header)
            .option("encoding", enc)
            .csv(files)
            .withColumn("source_file", F.col("_metadata.file_path"))
        )
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    bad = [r["path"] for r in picked if r["encoding"] is None]
    if bad:
        warnings.warn(f"skipped {len(bad)} files no encoding could decode: {bad[:5]}", stacklevel=2)
    if out is None:
        raise ValueError("no readable CSV file")
    return out


# Positional layout of an hourly air report dump: time, then every second column.
REPORT_COLUMNS = ("measured_text", "pm10", "pm25", "o3", "no2", "co", "so2")


def read_air_reports(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Air report dumps: columns taken by position (0, 2, 4, ...); only rows
    whose time cell has a colon are data, so preamble and unit rows drop.

    A report is one file, or one ``source_file=<name>`` folder of part files.
    The station name is the report's name up to the first '(' or '_'.
    """
    width = 2 * len(REPORT_COLUMNS) - 1
    schema = ", ".join(f"_c{i} string" for i in range(width))
    raw = spark.read.option("header", False).option("mode", "PERMISSIVE").schema(schema).csv(paths if isinstance(paths, str) else list(paths))
    file_name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    # File paths come percent-encoded; a plus sign in them is a plus sign.
    decoded = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    raw = raw.withColumn("_file", F.col("source_file") if "source_file" in raw.columns else decoded)
    cols = [F.col(f"_c{2 * i}").alias(n) for i, n in enumerate(REPORT_COLUMNS)]
    name = F.regexp_extract("_file", r"^([^(_]*)", 1)
    rows = raw.select(*cols, F.trim(name).alias("station_name"), F.col("_file").alias("source_file"))
    rows = rows.filter(F.col("measured_text").contains(":"))
    return rows.select(
        "station_name",
        "source_file",
        "measured_text",
        *[F.col(c).try_cast("double").alias(c) for c in REPORT_COLUMNS[1:]],
    )
