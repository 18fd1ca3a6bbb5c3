"""Reading files as streams on executors, in whichever shared store they lie."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

READ_BYTES = 8 << 20
#: Names that Hadoop gives to stores which other readers know under another name.
STORE_NAMES = {"s3a": "s3", "s3n": "s3", "wasbs": "abfss"}


def store_uri(path: str) -> str:
    """The URI of a path; characters that no URI may hold, such as blanks, are escaped, escapes are kept."""
    scheme, colon, rest = path.partition("://")
    return f"{STORE_NAMES.get(scheme, scheme)}://{quote(rest, safe='/%:@?&=+,;~')}" if colon else path.removeprefix("file:")


def open_store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return pyarrow.fs.FileSystem.from_uri(store_uri(path))


def sha256_of(path: str) -> str | None:
    """SHA-256 of a file, read in pieces of fixed size; null if there is no such file."""
    store, inner = open_store(path)
    if store.get_file_info(inner).type != pyarrow.fs.FileType.File:
        return None
    digest = hashlib.sha256()
    with store.open_input_stream(inner) as stream:
        while piece := stream.read(READ_BYTES):
            digest.update(piece)
    return digest.hexdigest()


def file_hashes(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """(path, sha256) of each file, one task per file."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"path": batch["path"], "sha256": [sha256_of(p) for p in batch["path"]]}, dtype=object)

    rows = [(path,) for path in sorted(set(paths))]
    listed = spark.sparkContext.parallelize(rows, max(1, len(rows))).toDF("path string")
    return listed.mapInPandas(compute, "path string, sha256 string")
