"""Best-fit packing of token sequences.

Documents are cut into pieces of at most the sequence length, and pieces are
placed best-fit decreasing: longest first, each into the open sequence that it
fills best. Rows are dealt evenly over groups of bounded size that are packed
side by side; a group wastes at most the rest of its last few sequences.

Defined results: a null text is an empty document, which still has its end
token; repeated rows are packed one by one; other columns are carried along.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .tokens import PRETOKEN, codec

CAPACITY = 2048
END_TOKEN = 0
GROUP_ROWS = 50_000


@functools.lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    """Compiled encoder for a vocabulary file whose ids rise with the merge ranks."""
    bpe = codec(path)
    made = [merged for _, _, merged in bpe.merges]
    if made != sorted(made):
        raise ValueError(f"the ids of {path} do not follow its merge ranks")
    ranks = {piece: i for i, piece in enumerate(bpe.pieces) if i not in bpe.added.values()}
    return tiktoken.Encoding("packing", pat_str=PRETOKEN.pattern, mergeable_ranks=ranks, special_tokens=bpe.added)


def token_ids(text: str | Column, path: str) -> Column:
    """Packed ids of a text column, as ``tokens.encode_column`` gives them.

    Its ids are only counted and copied here, so the compiled encoder serves.
    That one refuses texts with very long runs of white space; these are left
    to the codec.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoding = _encoding(path)

        def ids(text: str) -> bytes:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:
                return next(codec(path).encode([text]))

        return texts.map(ids)

    return encode(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def cut(df: DataFrame, ids: str = "ids", capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: ``piece``, ``start``, ``length`` and the piece's packed ids.

    The end token is added first. Only the first piece may be shorter than the capacity.
    """
    others = [c for c in df.columns if c not in {ids, "piece", "start", "length"}]
    end = F.lit(end_token.to_bytes(4, "little"))
    ended = df.select(*others, F.concat(F.coalesce(ids, F.lit(b"")), end).alias("_all"))
    total = (F.octet_length("_all") / 4).cast("long")
    sized = ended.withColumn("_total", total).withColumn("_first", (F.col("_total") - 1) % capacity + 1)
    pieces = F.transform(
        F.sequence(F.lit(0), ((F.col("_total") - F.col("_first")) / capacity).cast("int")),
        lambda i: F.struct(
            i.alias("piece"),
            F.when(i == 0, F.lit(0).cast("long")).otherwise(F.col("_first") + (i - 1) * F.lit(capacity).cast("long")).alias("start"),
            F.when(i == 0, F.col("_first")).otherwise(F.lit(capacity).cast("long")).alias("length"),
        ),
    )
    with_ids = F.transform(
        pieces,
        lambda p: F.struct(
            p["piece"].alias("piece"),
            p["start"].alias("start"),
            p["length"].alias("length"),
            F.substring(F.col("_all"), (4 * p["start"] + 1).cast("int"), (4 * p["length"]).cast("int")).alias(ids),
        ),
    )
    return sized.select(*others, F.inline(with_ids))


class OpenSequences:
    """Segment tree over the remaining capacities of open sequences."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room that still holds ``length``."""
        count, node = self.count, length + self.leaves
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not count[node]:
                node += 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.at[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length."""
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    open_sequences, used = OpenSequences(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        found = open_sequences.take_tightest(length)
        if found is None:
            found, used = (capacity, used), used + 1
        room, number = found
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            open_sequences.put(room - length, number)
    return sequence, offset


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece; lengths lie between 1 and the capacity."""
    others = [c for c in pieces.columns if c not in {"sequence_id", "offset"}]
    written = cut_lineage(pieces.select(*others))
    groups = max(1, -(-written.count() // group_rows))
    schema = T.StructType([*written.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            group = pa.Table.from_batches(batches)
            sequence, offset = best_fit_decreasing(group[length].to_numpy(), capacity)
            first = TaskContext.get().partitionId() << 32
            group = group.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
            yield from group.to_batches()

    return written.repartition(groups).mapInArrow(place, schema)


def pack_with_ids(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pack`` for pieces that carry their ids: only their lengths are gathered in groups."""
    written = cut_lineage(pieces.drop("sequence_id", "offset").withColumn("_number", F.monotonically_increasing_id()))
    places = pack(written.select("_number", length), length, capacity).drop(length)
    return written.join(places, "_number").drop("_number")
