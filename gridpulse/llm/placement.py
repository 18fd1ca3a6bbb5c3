"""Stable placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of
prime size. The shards take turns, each claiming its next free slot, until
the table is full; so all get the same number of slots, give or take one, and
adding or removing a shard moves few documents.

Defined results: rows with equal keys share a shard, and so do rows without a
key; existing columns named ``slot`` or ``shard`` are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _number(name: str, salt: bytes) -> int:
    return int.from_bytes(blake2b(name.encode(), digest_size=8, salt=salt).digest(), "little")


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """Name of the shard that owns each slot; ``slots`` is a prime above the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shard names must be unique, and no more than slots")
    if any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} is not a prime")
    next_slot = [_number(s, b"start") % slots for s in shards]
    step = [_number(s, b"step") % (slots - 1) + 1 for s in shards]
    owner: list[str | None] = [None] * slots
    free = slots
    while True:
        for i, shard in enumerate(shards):
            while owner[next_slot[i]] is not None:
                next_slot[i] = (next_slot[i] + step[i]) % slots
            owner[next_slot[i]] = shard
            free -= 1
            if not free:
                return owner


def place(df: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Add the ``slot`` and ``shard`` of each row.

    The table is broadcast: it has ``slots`` rows whatever the input's size.
    """
    owners = df.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot long, shard string")
    others = [c for c in df.columns if c not in {"slot", "shard"}]
    slotted = df.select(*others, F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("long").alias("slot"))
    return slotted.join(F.broadcast(owners), "slot").select(*others, "slot", "shard")
