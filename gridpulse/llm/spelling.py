"""Spelling variants: words one letter apart, grouped under the usual form.

Letters are hashed to a few symbols. All one-edit neighbours of each reduced
word are generated and joined with the reduced vocabulary, which brings the
words that may be one edit apart together; their original strings decide. An
insertion into one word is a deletion from the other, and a replacement works
both ways, so each pair of reduced words is generated from one side only.

The alphabet grows with the vocabulary: a reduced form then stands for a few
words only, however many there are.

Defined results: a null text has no words; repeated rows count again; a word
that no other is near stands for itself; an empty table has no words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7
LEAST_COUNT = 2
TIMES_AS_OFTEN = 10
HELD_WORDS = 200_000
BLOCK_CELLS = 2_000_000
LEAST_SYMBOLS = 4
#: Odd, so that it has an inverse among the 64-bit integers.
BASE = 0x9E3779B97F4A7C15


def word_counts(df: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Occurrences ``n`` of every word of at least ``shortest`` letters; A-Z count as a-z."""
    long_run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def rows(counts: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                counts.update(long_run.findall(value.encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    texts = df.select(F.col(text).alias("text")).where("text IS NOT NULL")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(words: pd.Series, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the words of each length, and their letters hashed to 1, 2, ..."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        for block in np.array_split(at, -(-len(at) * length // BLOCK_CELLS)):
            letters = np.array(words.iloc[block].tolist(), dtype=f"<U{length}").view(np.uint32).reshape(len(block), length)
            yield block, letters.astype(np.uint64) % np.uint64(symbols) + np.uint64(1)


def _terms(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base by position, and each symbol times its power; their sum stands for the word."""
    powers = np.multiply.accumulate(np.full(symbols.shape[1], BASE, dtype=np.uint64))
    return powers, symbols * powers


def reduced_forms(words: pd.Series, symbols: int) -> pd.Series:
    forms = np.empty(len(words), dtype=np.uint64)
    for at, letters in _symbols(words, symbols):
        forms[at] = _terms(letters)[1].sum(axis=1)
    return pd.Series(forms.view(np.int64), index=words.index)


def neighbourhoods(words: pd.Series, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (reduced word, neighbour): every deletion, and every replacement by a greater symbol."""
    back = np.uint64(pow(BASE, -1, 2**64))
    for _, letters in _symbols(words, symbols):
        powers, terms = _terms(letters)
        form = terms.sum(axis=1)
        before = np.zeros(len(form), dtype=np.uint64)
        for i in range(letters.shape[1]):
            # Of equal symbols in a row only the last is deleted; the others give the same word.
            alone = slice(None) if i + 1 == letters.shape[1] else letters[:, i] != letters[:, i + 1]
            yield form[alone], (before + (form - before - terms[:, i]) * back)[alone]
            before = before + terms[:, i]
            for symbol in range(2, symbols + 1):
                lower = letters[:, i] < symbol
                yield form[lower], form[lower] + (np.uint64(symbol) - letters[lower, i]) * powers[i]


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """Pairs of words, each once, that differ by one inserted, deleted or replaced letter."""

    def generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            for pair in neighbourhoods(batch["word"], symbols):
                held.append(pair)
                size += len(pair[0])
                if size > BLOCK_CELLS:
                    yield joined(held)
                    held, size = [], 0
            if held:
                yield joined(held)

    def joined(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        one, other = (np.concatenate(side).view(np.int64) for side in zip(*pairs, strict=True))
        return pd.DataFrame({"one": one, "other": other})

    @F.pandas_udf("long")
    def reduce(words: pd.Series) -> pd.Series:
        return reduced_forms(words, symbols)

    reduced = cut_lineage(vocabulary.select("word", reduce("word").alias("form")))
    forms = cut_lineage(reduced.groupBy("form").agg(F.min("word").alias("word")))
    generated = forms.select("word").mapInPandas(generate, "one long, other long")
    met = generated.join(forms.select(F.col("form").alias("other")).hint("shuffle_hash"), "other").distinct()
    one, other = (reduced.select(F.col("form").alias(side), F.col("word").alias(f"{side}_word")) for side in ("one", "other"))
    apart = met.join(one, "one").join(other, "other")
    alike = one.join(other, (F.col("one") == F.col("other")) & (F.col("one_word") < F.col("other_word")))
    pairs = apart.select("one_word", "other_word").union(alike.select("one_word", "other_word"))
    return pairs.where(F.levenshtein("one_word", "other_word", 1) == 1)


def variants(counts: DataFrame, least_count: int = LEAST_COUNT, times_as_often: int = TIMES_AS_OFTEN, shortest: int = SHORTEST) -> DataFrame:
    """Usual form and root of every word of ``word_counts`` that occurs ``least_count`` times.

    ``form`` is the most frequent near word if it is ``times_as_often`` as
    frequent as the word itself (``form_n`` its count), ``root`` the end of the
    chain of forms, ``n_near`` the number of near words.
    """
    words = cut_lineage(counts.where(F.col("n") >= least_count).select("word", "n"))
    size, most = words.agg(F.count("*"), F.max("n")).first()
    near = near_words(words, max(LEAST_SYMBOLS, math.ceil(2 * size ** (1 / shortest))))
    near = cut_lineage(near)
    both = near.union(near.select("other_word", "one_word")).toDF("word", "near")
    counted = both.join(words.toDF("near", "near_n"), "near")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("_best"))
    usual = -F.col("_best.col1") >= times_as_often * F.col("n")
    formed = cut_lineage(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("_best.near")).alias("form"),
            F.when(usual, -F.col("_best.col1")).alias("form_n"),
        )
    )
    # Counts grow by the same factor at every step, which bounds the length of a chain.
    chains = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = math.log(max(most or 1, 2), times_as_often) + 1
    for _ in range(math.ceil(math.log2(steps))):
        onward = chains.toDF("root", "_next")
        chains = cut_lineage(chains.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return formed.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
