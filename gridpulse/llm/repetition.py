"""Quality rules on repetition inside a text.

A text fails the base rules when it has fewer than 50 words or when over half
of its words stand in three-word windows that it holds twice or more. Beyond
them it is judged by coverage: the share of its characters that lie in word
runs of a given length found more than once, and in lines seen before. Words
are runs of characters other than ASCII white space.

Defined results: a null or empty text has no words, so it fails the base
rules; a text's verdict never depends on other rows, so repeated rows get the
same one; measure columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
BASE_WINDOW = 3
MAX_REPEATED_WORDS = 0.5
#: Largest share of characters that repeated runs of so many words may cover.
#: A short text that says one paragraph twice stays below these.
MAX_RUN_COVERAGE = {5: 0.35, 7: 0.33, 10: 0.30}
#: Largest share of characters in lines that stand earlier in the text.
MAX_LINE_COVERAGE = 0.3
BLOCK_CHARS = 4_000_000
#: Odd multipliers modulo 2**64 for the rolling hash and for telling texts apart.
ROLL = np.uint64(0x9E3779B97F4A7C15)
APART = np.uint64(0xD6E8FEB86659FD93)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words")


def run_column(length: int) -> str:
    return f"repeat_chars_{length}"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of the keys that occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    mask = np.zeros(len(keys), dtype=bool)
    mask[order[1:]] = same
    mask[order[:-1]] |= same
    return mask


def _lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and their word characters."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0, 0
    seen, count, chars = set(), 0, 0
    for line in lines:
        if line in seen:
            inside = len(line) - sum(map(line.count, BLANKS))
            count += inside > 0
            chars += inside
        seen.add(line)
    return count, chars


def measure(texts: list[str], lengths: tuple[int, ...]) -> pd.DataFrame:
    """Counts and repetition coverage of each text.

    The word hashes of all texts lie in one array. The hash of a run grows by
    one word at a time, and a run can only repeat where its shorter start
    repeats, so each length looks only at the places the last one left.
    """
    words = [t.encode().split() for t in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    flat = list(chain.from_iterable(words))
    hashes = np.fromiter(map(hash, flat), np.int64, len(flat)).view(np.uint64)
    doc = np.repeat(np.arange(len(texts)), n_words)
    lines = [_lines(t) for t in texts]
    out = {
        "n_words": n_words,
        "word_chars": [len(t) - sum(map(t.count, BLANKS)) for t in texts],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [n for n, _ in lines],
        "dup_line_chars": [n for _, n in lines],
    }
    chars = np.zeros(len(flat), dtype=np.int64)
    places, rolled = np.arange(len(flat)), hashes.copy()
    for length in range(2, max(*lengths, BASE_WINDOW) + 1):
        last = places + length - 1
        inside = last < len(flat)
        inside[inside] = doc[last[inside]] == doc[places[inside]]
        places, last = places[inside], last[inside]
        rolled = rolled[inside] * ROLL + hashes[last]
        if length != BASE_WINDOW and length not in lengths:
            continue
        again = _repeated(rolled ^ (doc[places].astype(np.uint64) * APART))
        places, rolled = places[again], rolled[again]
        edges = np.zeros(len(flat) + 1, dtype=np.int64)
        edges[places] += 1
        edges[places + length] -= 1
        covered = np.flatnonzero(np.cumsum(edges[:-1]))
        if length == BASE_WINDOW:
            out["n_repeat_words"] = np.bincount(doc[covered], minlength=len(texts))
            chars[covered] = np.fromiter((len(flat[i].decode()) for i in covered.tolist()), np.int64, len(covered))
        if length in lengths:
            out[run_column(length)] = np.bincount(doc[covered], weights=chars[covered], minlength=len(texts)).astype(np.int64)
    return pd.DataFrame(out)


def _blocks(texts: pd.Series) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def measures(text: str | Column, lengths: tuple[int, ...]) -> Column:
    """Struct of all counts of a text column."""
    names = [*COUNTS, *map(run_column, lengths)]

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [measure(block, lengths)[names] for block in _blocks(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=names, dtype="int64")

    return count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def judge(
    df: DataFrame,
    text: str = "text",
    max_run_coverage: Mapping[int, float] = MAX_RUN_COVERAGE,
    max_line_coverage: float = MAX_LINE_COVERAGE,
) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to each row."""
    lengths = tuple(sorted(max_run_coverage))
    if lengths[0] < BASE_WINDOW:
        raise ValueError(f"runs have {BASE_WINDOW} words at least")
    counts = measures(text, lengths)
    names = [*COUNTS, *map(run_column, lengths)]
    given = [c for c in df.columns if c not in {*names, "base_failed", "kept"}]
    counted = df.select(*given, counts.alias("_counts")).select(*given, "_counts.*")
    total = F.col("word_chars")
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_WORDS * F.col("n_words"))
    excess = F.col("dup_line_chars") > max_line_coverage * total
    for length, most in max_run_coverage.items():
        excess |= F.col(run_column(length)) > most * total
    return counted.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & ~excess)
