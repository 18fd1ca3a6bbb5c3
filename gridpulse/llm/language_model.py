"""Scores of texts by a language model whose pair counts fill a Bloom filter.

The model is trained on part of the rows and scores all of them. Counts of
word pairs are rounded down to powers of two: level 1 is a count of 1, level 2
one of 2 or 3, and so on. A pair of level n is put into the filter n times,
once with each number from 1 to n. Probing these numbers until one is missing
gives the level back. The probability of a word mixes the
pair's share of its first word's count with the probability of the word alone:

    P(w | v) = (pairs(v, w) + prior * P(w)) / (count(v) + prior)

As counts are rounded down, the probabilities of all words after another never
add up to more than one, but for the few false hits of the filter.

Counts of single words are exact. The most frequent words, up to a fixed
number, are broadcast; the counts of all others reach each text by a join. The
filter is built in segments, one task each, and broadcast in parts of bounded
size. Each part scores the pairs that it holds, so a filter of several parts
reads the texts once for each.

Defined results: a null text is empty and has one token, its end; repeated
rows are counted and scored one by one; without training rows every score is
that of a model that knows no word. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

PRIOR = 1000.0
ADDED = 0.1
HEAD_WORDS = 1_000_000
SEGMENT_TOKENS = 2_000_000
PART_BYTES = 128 << 20
BLOCK_TOKENS = 1_000_000
PROBED_PAIRS = 1 << 15
#: With 12 bits for each entry, 8 hashes find one of 300 absent pairs by mistake.
HASHES = 8
BITS_PER_ENTRY = 12
#: No word has a blank.
END = np.uint64(xxhash.xxh64_intdigest(b" "))
SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


class Words(dict):
    """Hash of every word met so far."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def tokens(self, text: str) -> np.ndarray:
        """Hashes of a text's words, A-Z as a-z, and of its end."""
        if len(self) > BLOCK_TOKENS:
            self.clear()
        words = text.encode().lower().split()
        out = np.empty(len(words) + 1, dtype=np.uint64)
        out[:-1] = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        out[-1] = END
        return out


def blocks(texts: pd.Series, words: Words) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, tokens and first token of each text, for blocks of texts with a bounded number of tokens."""
    held: list[np.ndarray] = []
    begin = size = 0
    for i, text in enumerate(texts, 1):
        held.append(words.tokens(text))
        size += len(held[-1])
        if size >= BLOCK_TOKENS or i == len(texts):
            lengths = np.fromiter(map(len, held), np.int64, len(held))
            yield slice(begin, i), np.concatenate(held), np.cumsum(lengths) - lengths
            held, begin, size = [], i, 0


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pair_hashes(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of every token with the one before it; a text follows the end of another."""
    before = np.roll(tokens, 1)
    before[starts] = END
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values)
    values = values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, dtype=np.int64)
    return values[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _collected(texts: Iterator[pd.DataFrame], hashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different hashes of the texts and their counts, summed up over a few million at a time."""
    words, held, size = Words(), [], 0
    for batch in texts:
        for _, tokens, starts in blocks(batch["text"], words):
            held.append(np.unique(hashes(tokens, starts), return_counts=True))
            size += len(held[-1][0])
            if size > SEGMENT_TOKENS:
                yield _summed(*map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
    if held:
        yield _summed(*map(np.concatenate, zip(*held, strict=True)))


def word_counts(texts: DataFrame) -> DataFrame:
    """Exact count ``n`` of every token, by its hash ``word``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found, counts in _collected(batches, lambda tokens, starts: tokens):
            yield pd.DataFrame({"word": found.view(np.int64), "n": counts})

    return texts.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def filter_bits(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bloom filter of a segment: pair x of level n is entered as (x, 1) to (x, n)."""
    levels = np.frexp(counts)[1]
    size = np.uint64(-(-max(64, int(levels.sum()) * BITS_PER_ENTRY) // 8) * 8)
    bits = np.zeros(int(size), dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        start, step = steps(pairs[levels >= level], level)
        for i in range(HASHES):
            bits[(start + np.uint64(i) * step) % size] = True
    return np.packbits(bits, bitorder="little")


def steps(pairs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First place of (pair, level) in the filter and the way from one place to the next."""
    start = mixed(pairs + np.uint64(level))
    return start, mixed(start) | np.uint64(1)


class Part:
    """Some neighbouring segments of the filter."""

    def __init__(self, first: int, segments: int, filters: list[bytes]):
        self.first, self.count, self.segments = first, len(filters), segments
        sizes = np.array([len(f) for f in filters], dtype=np.uint64)
        self.sizes, self.offsets = sizes * np.uint64(8), np.cumsum(sizes) - sizes
        self.bits = np.frombuffer(b"".join(filters), dtype=np.uint8)

    def holds(self, pairs: np.ndarray) -> np.ndarray:
        return (segment_of(pairs, self.segments) - self.first).view(np.uint64) < self.count

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """Rounded count of each pair of this part."""
        # Frequent pairs have the most levels, so each is probed once.
        different, places = np.unique(pairs, return_inverse=True)
        # Blocks of this size stay in a core's cache.
        parts = [self._counts(different[begin : begin + PROBED_PAIRS]) for begin in range(0, len(different), PROBED_PAIRS)]
        return np.concatenate([np.empty(0), *parts])[places]

    def _counts(self, pairs: np.ndarray) -> np.ndarray:
        found = np.zeros(len(pairs))
        segment = segment_of(pairs, self.segments) - self.first
        alive, level, sizes, offsets = np.arange(len(pairs)), 0, self.sizes[segment], self.offsets[segment]
        while len(alive):
            level += 1
            place, step = steps(pairs, level)
            for _ in range(HASHES):
                bit = place % sizes
                hit = np.flatnonzero(self.bits[offsets + (bit >> np.uint64(3))] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                if len(hit) < len(alive):
                    alive, pairs, sizes, offsets, place, step = (x[hit] for x in (alive, pairs, sizes, offsets, place, step))
                place = place + step
            found[alive] = 2.0 ** (level - 1)
        return found


def segment_of(pairs: np.ndarray, segments: int) -> np.ndarray:
    return ((pairs >> np.uint64(20)) % np.uint64(segments)).astype(np.int64)


def pair_filter(texts: DataFrame, segments: int) -> DataFrame:
    """Segments of the filter of all pairs: ``segment`` and its ``bits``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs, counts in _collected(batches, pair_hashes):
            segment = segment_of(pairs, segments)
            order = np.argsort(segment, kind="stable")
            present, starts = np.unique(segment[order], return_index=True)
            split = lambda values, kind: [part.astype(kind).tobytes() for part in np.split(values[order], starts[1:])]
            yield pd.DataFrame({"segment": present, "pairs": split(pairs, "<u8"), "counts": split(counts, "<i8")})

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        joined = (np.frombuffer(b"".join(group[name]), kind) for name, kind in (("pairs", "<u8"), ("counts", "<i8")))
        return pd.DataFrame({"segment": key[0], "bits": [filter_bits(*_summed(*joined)).tobytes()]})

    counted = texts.mapInPandas(count, "segment long, pairs binary, counts binary")
    return counted.groupBy("segment").applyInPandas(build, "segment long, bits binary")


def filter_parts(filters: DataFrame, segments: int, part_bytes: int) -> Iterator[Part]:
    """The filter in parts of about ``part_bytes`` at most; one at a time passes through the driver."""
    size = filters.agg(F.sum(F.octet_length("bits"))).first()[0] or 0
    together = -(-segments // max(1, -(-size // part_bytes)))
    for first in range(0, segments, together):
        last = min(first + together, segments)
        bits = {r["segment"]: bytes(r["bits"]) for r in filters.where(F.col("segment").between(first, last - 1)).toLocalIterator()}
        yield Part(first, segments, [bits.get(s, bytes(8)) for s in range(first, last)])


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes and counts of at most ``most`` words, and the least count that they have."""
    power = F.floor(F.log2("n")).cast("int")
    least = 62
    for row in counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        most -= row["count"]
        if most < 0:
            break
        least = row["power"]
    head = counts.where(F.col("n") >= 2**least).toArrow()
    words, n = head["word"].to_numpy().view(np.uint64), head["n"].to_numpy()
    order = np.argsort(words)
    return words[order], n[order], 2**least


def _found(sorted_words: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    if not len(sorted_words):
        return np.zeros(len(tokens), dtype=np.int64)
    # A text repeats its words: each is looked up once, in the order of the list.
    different, places = np.unique(tokens, return_inverse=True)
    at = np.minimum(np.searchsorted(sorted_words, different), len(sorted_words) - 1)
    return np.where(sorted_words[at] == different, counts[at], 0)[places]


def score(
    df: DataFrame,
    is_training: Column,
    text: str = "text",
    prior: float = PRIOR,
    head_words: int = HEAD_WORDS,
    segment_tokens: int = SEGMENT_TOKENS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Every row without its text, and with its scores by the model of the rows that ``is_training`` names.

    n_tokens counts the words and the end, n_known those seen in training, and
    train_tokens all training tokens. base_score and score are the log10
    probability of the text by single words and by pairs of words.
    """
    spark = df.sparkSession
    others = [c for c in df.columns if c != text and c not in SCORES]
    texts = df.where(is_training).select(F.coalesce(text, F.lit("")).alias("text"))
    counts = cut_lineage(word_counts(texts))
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    segments = max(1, -(-total // segment_tokens))
    filters = cut_lineage(pair_filter(texts, segments))
    words, numbers, least = frequent_words(counts, head_words)
    head = spark.sparkContext.broadcast((words, numbers))

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, frequent = Words(), head.value
        for batch in batches:
            for rows, tokens, starts in blocks(batch["text"], known):
                missing = np.flatnonzero(_found(*frequent, tokens) == 0)
                at = np.searchsorted(starts, missing, "right") - 1 + rows.start
                yield pd.DataFrame({"_row": batch["_row"].to_numpy()[at], "_row2": batch["_row2"].to_numpy()[at], "word": tokens[missing].view(np.int64)})

    row = [F.xxhash64(*df.columns).alias("_row"), F.xxhash64(F.lit(1), *df.columns).alias("_row2")]
    keyed = df.select(F.struct(*others).alias("_given"), F.coalesce(text, F.lit("")).alias("_text"), *row)
    looked_up = (
        keyed.select(F.col("_text").alias("text"), "_row", "_row2")
        .mapInPandas(rare, "_row long, _row2 long, word long")
        .join(counts.where(F.col("n") < least), "word")
        .groupBy("_row", "_row2")
        .agg(F.collect_set(F.struct("word", "n")).alias("_rare"))
    )
    scored = keyed.join(looked_up, ["_row", "_row2"], "left").select("_given", "_text", "_rare", F.struct(F.lit(0.0).alias("score")).alias("_so_far"))
    ends = counts.where(F.col("word") == int(END.view(np.int64))).select("n").first()
    before_first = ends["n"] if ends else 0

    def with_part(part: Broadcast) -> Column:
        @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
        def compute(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
            known = Words()
            for texts, rare_words, rare_counts, so_far in batches:
                found = []
                for rows, tokens, starts in blocks(texts, known):
                    listed, n = (np.concatenate([np.empty(0, dtype=np.int64), *x.iloc[rows].dropna()]).astype(np.int64) for x in (rare_words, rare_counts))
                    listed = listed.view(np.uint64)
                    order = np.argsort(listed)
                    seen = np.maximum(_found(*head.value, tokens), _found(listed[order], n[order], tokens))
                    alone = (seen + ADDED) / (total + ADDED * (different + 1))
                    before = np.roll(seen, 1)
                    before[starts] = before_first
                    pairs = pair_hashes(tokens, starts)
                    held = np.flatnonzero(part.value.holds(pairs))
                    gained = np.zeros(len(tokens))
                    gained[held] = np.log10((part.value.counts(pairs[held]) + prior * alone[held]) / (before[held] + prior))
                    sums = [np.diff(np.append(starts, len(tokens))), *(np.add.reduceat(x, starts) for x in ((seen > 0).astype(np.int64), np.log10(alone), gained))]
                    found.append(pd.DataFrame(dict(zip(["n_tokens", "n_known", "base_score", "score"], sums, strict=True))))
                joined = pd.concat(found, ignore_index=True)
                joined["score"] += so_far.to_numpy()
                yield joined

        return compute("_text", "_rare.word", "_rare.n", "_so_far.score")

    for i, part in enumerate(filter_parts(filters, segments, part_bytes)):
        if i:
            scored = cut_lineage(scored)
        scored = scored.withColumn("_so_far", with_part(spark.sparkContext.broadcast(part)))
    return scored.select("_given.*", "_so_far.n_tokens", "_so_far.n_known", F.lit(total).cast("long").alias("train_tokens"), "_so_far.base_score", "_so_far.score")
