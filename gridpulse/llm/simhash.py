"""Near-duplicate groups by the bit distance of 64-bit text fingerprints.

Candidate pairs come from anchor points. Each half of a fingerprint is a
32-bit word, and the anchors are the words whose set bits have positions that
XOR to zero: a covering code of radius 1, as flipping the bit at the XOR leads
to an anchor. Two fingerprints at distance d or less differ in at most d // 2
bits in one of the halves. If each fingerprint is copied to all anchors within
the radius plus d // 2 of either half, the two meet at an anchor.

Defined results: a null, empty or blank text has fingerprint zero and is
linked like any other; repeated rows share a component; rows without an id
get a component but never name one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
WORD_BITS = 32
COVERING_RADIUS = 1


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if more than half of the text's word shingles have it set in their hash."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(b" ".join(run), seed) for run in runs], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprint_column(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], index=texts.index, dtype="int64")

    return compute(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def _position_xor(words: np.ndarray) -> np.ndarray:
    """XOR of the positions of each word's set bits."""
    out = np.zeros(len(words), dtype=np.int64)
    for k in range(WORD_BITS.bit_length() - 1):
        mask = np.uint64(sum(1 << i for i in range(WORD_BITS) if i >> k & 1))
        out |= (np.bitwise_count(words & mask).astype(np.int64) & 1) << k
    return out


def _steps_to_anchors(reach: int) -> list[np.ndarray]:
    """For each position XOR, the bit patterns of at most ``reach`` bits that lead to an anchor."""
    steps: list[list[int]] = [[] for _ in range(WORD_BITS)]
    for size in range(reach + 1):
        for bits in combinations(range(WORD_BITS), size):
            steps[reduce(int.__xor__, bits, 0)].append(sum(1 << i for i in bits))
    return [np.array(s, dtype=np.uint64) for s in steps]


def anchored(fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (anchor, fingerprint) for all anchors that each fingerprint is copied to."""
    steps = _steps_to_anchors(COVERING_RADIUS + max_distance // 2)
    raw, anchors, copies = fingerprints.view(np.uint64), [], []
    for half in (0, 1):
        words = raw >> np.uint64(WORD_BITS * half) & np.uint64(2**WORD_BITS - 1)
        which = _position_xor(words)
        for value, patterns in enumerate(steps):
            rows = np.flatnonzero(which == value)
            at = words[rows, None] ^ patterns[None, :]
            anchors.append((at | np.uint64(half << WORD_BITS)).ravel().view(np.int64))
            copies.append(np.repeat(fingerprints[rows], len(patterns)))
    return np.concatenate(anchors), np.concatenate(copies)


def linked(members: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Compare the fingerprints at one anchor; yield a tree of links for each connected set.

    Whatever is within reach of a fingerprint leaves the rest before the next
    comparison, so a dense set of near copies costs far less than all its pairs.
    """
    rest = members
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            near = np.bitwise_count((rest ^ front.pop()).view(np.uint64)) <= max_distance
            if near.any():
                reached = rest[near]
                rest = rest[~near]
                front.extend(reached)
                yield from ((int(x), int(root)) for x in reached)


def links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (high, low) that connect all distinct fingerprints within the distance.

    Takes a column ``fingerprint`` of distinct values. Anchors are sorted
    within partitions and read as a stream: only the members of one anchor are
    held beyond a batch.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            anchors, copies = anchored(batch["fingerprint"].to_numpy(np.int64), max_distance)
            yield pd.DataFrame({"anchor": anchors, "fingerprint": copies})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def pairs(anchors: np.ndarray, members: np.ndarray) -> pd.DataFrame:
            cuts = np.flatnonzero(np.diff(anchors)) + 1
            starts, stops = np.append(0, cuts), np.append(cuts, len(anchors))
            shared = stops - starts > 1
            found = {
                pair
                for a, b in zip(starts[shared].tolist(), stops[shared].tolist(), strict=True)
                for pair in linked(members[a:b], max_distance)
            }
            return pd.DataFrame(list(found), columns=["high", "low"], dtype="int64")

        for batch in batches:
            if not len(batch):
                continue
            anchors, members = batch["anchor"].to_numpy(np.int64), batch["fingerprint"].to_numpy(np.int64)
            tail = int(np.searchsorted(anchors, anchors[-1]))
            if tail:
                held.append((anchors[:tail], members[:tail]))
                yield pairs(*(np.concatenate(x) for x in zip(*held, strict=True)))
                held = []
            elif held and held[-1][0][-1] != anchors[0]:
                yield pairs(*(np.concatenate(x) for x in zip(*held, strict=True)))
                held = []
            held.append((anchors[tail:], members[tail:]))
        if held:
            yield pairs(*(np.concatenate(x) for x in zip(*held, strict=True)))

    at_anchors = fingerprints.select("fingerprint").mapInPandas(spread, "anchor long, fingerprint long")
    sorted_anchors = at_anchors.repartition("anchor").sortWithinPartitions("anchor", "fingerprint")
    return sorted_anchors.mapInPandas(compare, "high long, low long").distinct()


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per row: its id, ``fingerprint`` (long) and ``component_id``, the smallest id it is linked with."""
    marked = cut_lineage(df.select(F.col(id_col), fingerprint_column(text, shingle_words).alias("fingerprint")))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min(id_col).alias("_first")))
    roots = components(cut_lineage(links(distinct, max_distance)))
    joined = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root")
    )
    first = joined.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = joined.join(first, "_root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def deduplicate(df: DataFrame, id_col: str = "doc_id", text: str = "text", **how: int) -> DataFrame:
    """Keep one row of each component: the one with the smallest id, or any if none has an id.

    Rows are told apart by a key of their own, written with them, so ids may be
    missing or shared by different texts.
    """
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("number"))
    keyed = cut_lineage(df.withColumn("_row", row))
    groups = near_duplicates(keyed, "_row", text, **how)
    kept = groups.where("_row.number = component_id.number").select(F.col("_row.number").alias("_number"))
    return keyed.join(kept, keyed["_row.number"] == kept["_number"], "left_semi").drop("_row")
