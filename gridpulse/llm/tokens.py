"""Byte-level BPE encoding and decoding of whole texts.

Ids are kept as packed little-endian unsigned 32-bit integers in a binary
column: the layout training readers map into memory, four bytes a token.

Defined results: a null text counts as empty and gives zero ids; the strings
of the file's added tokens become their own ids; repeated rows are encoded
alike; an existing column of the output name is replaced.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabulary, as its file's format defines it.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: White space next to a blank, or a blank at either end: here a blank need not begin a token.
LOOSE_BLANK = re.compile(r"\s | \s|^ | $")
BLOCK_CHARS = 2_000_000
CACHED_CHUNKS = 400_000
DEAD, WORD_END = -2, -1


def _byte_letters() -> list[str]:
    """The letter that stands for each byte value: printable bytes stand for
    themselves, the others take the code points from 256 on in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class BpeCodec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as fh:
            spec = json.load(fh)
        letters = _byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        vocab = spec["model"]["vocab"]
        self.pieces = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in vocab.items():
            self.pieces[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self.added.items():
            self.pieces[i] = content.encode()
        self._added_split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

        self.byte_ids = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.merges: list[tuple[int, int, int]] = []
        #: For each token, the ranks of its merges with a token to its left or right.
        self.rank_with_left: dict[int, dict[int, int]] = {}
        self.rank_with_right: dict[int, dict[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b = vocab[left], vocab[right]
            self.merges.append((a, b, vocab[left + right]))
            self.rank_with_left.setdefault(b, {})[a] = rank
            self.rank_with_right.setdefault(a, {})[b] = rank
        self.byte_pair_rank = np.full((256, 256), -1, dtype=np.int64)
        for first, a in enumerate(self.byte_ids.tolist()):
            for second, b in enumerate(self.byte_ids.tolist()):
                self.byte_pair_rank[first, second] = self.rank_with_right.get(a, {}).get(b, -1)
        self._chunk_ids: dict[str, bytes] = {}
        self._word_ids: dict[str, bytes] = {}

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word.

        The words lie end to end in one array. An index maps every pair that
        has a merge rank to all its positions; ranks are applied in ascending
        order to all their positions at once, and each merge adds the two
        pairs it creates to the index. Positions that an earlier merge has
        changed are recognised by their symbols and passed over.
        """
        if not words:
            return []
        raw = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        symbols = self.byte_ids[raw]
        symbols[ends] = WORD_END
        ranks = np.append(self.byte_pair_rank[raw[:-1], raw[1:]], -1)
        ranks[ends] = -1
        ranks[ends - 1] = -1
        ranked = np.flatnonzero(ranks >= 0)
        ranked = ranked[np.argsort(ranks[ranked], kind="stable")]
        active, starts = np.unique(ranks[ranked], return_index=True)
        positions = {r: p.tolist() for r, p in zip(active.tolist(), np.split(ranked, starts[1:]), strict=False)}
        heap = active.tolist()

        at = symbols.tolist()
        after = list(range(1, len(at) + 1))
        before = list(range(-1, len(at) - 1))
        while heap:
            rank = heapq.heappop(heap)
            left, right, merged = self.merges[rank]
            with_left, with_right = self.rank_with_left.get(merged), self.rank_with_right.get(merged)
            for p in sorted(positions.pop(rank)):
                q = after[p]
                if at[p] != left or at[q] != right:
                    continue
                at[p], at[q] = merged, DEAD
                q = after[p] = after[q]
                before[q] = p
                created = []
                if with_left and (found := with_left.get(at[before[p]])) is not None:
                    created.append((found, before[p]))
                if with_right and (found := with_right.get(at[q])) is not None:
                    created.append((found, p))
                for found, start in created:
                    if found in positions:
                        positions[found].append(start)
                    else:
                        positions[found] = [start]
                        heapq.heappush(heap, found)
        ids = np.array(at, dtype=np.int64)
        ids = ids[ids != DEAD]
        stops = np.flatnonzero(ids == WORD_END)
        packed = ids.astype("<u4").tobytes()
        first = [0, *(4 * (stops[:-1] + 1)).tolist()]
        return [packed[a:b] for a, b in zip(first, (4 * stops).tolist(), strict=True)]

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """Parts of a text that are encoded independently of each other.

        A single blank between two other characters always begins a token, so
        a text with only such blanks is cut there without the slower pattern.
        """
        if LOOSE_BLANK.search(text):
            return PRETOKEN.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + x for x in rest]]

    def _learn(self, chunks: Iterable[str]) -> None:
        known = self._chunk_ids
        new = [c for c in set(chunks) if c not in known]
        tokens = [PRETOKEN.findall(c) for c in new]
        ids = self._word_ids
        words = list({w for ws in tokens for w in ws if w not in ids})
        ids.update(zip(words, self.merge_words([w.encode() for w in words]), strict=True))
        for chunk, ws in zip(new, tokens, strict=True):
            known[chunk] = ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws])

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text, in order; texts are taken in blocks of bounded size."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        if len(self._chunk_ids) > CACHED_CHUNKS:
            self._chunk_ids.clear()
            self._word_ids.clear()
        split = []
        for text in texts:
            parts = self._added_split.split(text) if self._added_split else [text]
            split.append([self._chunks(part) if i % 2 == 0 else part for i, part in enumerate(parts)])
        self._learn(c for parts in split for part in parts[::2] for c in part)
        ids = self._chunk_ids
        return [
            b"".join(
                b"".join([ids[c] for c in part]) if i % 2 == 0 else self.added[part].to_bytes(4, "little")
                for i, part in enumerate(parts)
            )
            for parts in split
        ]

    def decode(self, packed: bytes) -> str:
        pieces = self.pieces
        return b"".join([pieces[i] for i in np.frombuffer(packed, "<u4").tolist()]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(path: str) -> BpeCodec:
    """One codec per file and Python worker, so that tasks share what it has learnt."""
    return BpeCodec(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR, which every worker must have."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_column(text: str | Column, path: str) -> Column:
    """Packed ids of a text column."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(path)
        for texts in batches:
            yield pd.Series(list(bpe.encode(texts)), index=texts.index, dtype=object)

    return encode(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def decode_column(ids: str | Column, path: str) -> Column:
    """Text of a column of packed ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(path)
        for packed in batches:
            yield pd.Series([bpe.decode(p) for p in packed], index=packed.index, dtype=object)

    return decode(ids)


def round_trip_column(text: str | Column, path: str) -> Column:
    """Struct of a text's packed ``ids`` and the text ``decoded`` from them, made in one Python worker."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = codec(path)
        for texts in batches:
            ids = list(bpe.encode(texts))
            yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(p) for p in ids]}, dtype=object)

    return both(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def encode(df: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the packed ids of each text."""
    return df.withColumn(ids, encode_column(text, path))


def decode(df: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's packed ids stand for."""
    return df.withColumn(text, decode_column(ids, path))


def token_count(ids: str | Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")
