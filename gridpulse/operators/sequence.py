"""Gap-free sequence numbers within groups, without a single-task window.

A ``row_number()`` window over a group puts the whole group in one task; a
region can hold a third of all rows. Here the rows are range-partitioned on
(group, order) so one group may span many partitions, each partition numbers
its rows locally, and per-partition counts (a table of partitions x groups)
give every partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .joins import broadcast_bounded

BLOCK_ROWS = 10_000


def _row_key(b: pd.DataFrame, groups: Sequence[str], i: int) -> tuple:
    return tuple(None if pd.isna(b[g].iloc[i]) else b[g].iloc[i] for g in groups)


def sequence_numbers(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    name: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in the given total order.

    ``order`` must make the order total (end with a unique key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    group_names = list(groups)
    schema = T.StructType(
        ranged.schema.fields
        + [T.StructField("_part", T.IntegerType()), T.StructField("_local", T.LongType())]
    )

    def number(batches):
        # Rows arrive sorted by (groups, order), so each group is one run of
        # rows; only the first run of a batch can continue the previous batch.
        pid = TaskContext.get().partitionId()
        last_key, last_count = None, 0
        for b in batches:
            n = len(b)
            if n == 0:
                continue
            change = np.zeros(n, dtype=bool)
            change[0] = True
            for g in group_names:
                na = b[g].isna().to_numpy()
                vals = b[g].to_numpy()
                diff = (na[1:] != na[:-1]) | (~na[1:] & ~na[:-1] & (vals[1:] != vals[:-1]))
                change[1:] |= diff
            run = np.cumsum(change) - 1
            starts = np.flatnonzero(change)
            local = np.arange(n, dtype=np.int64) - starts[run] + 1
            first_key = _row_key(b, group_names, 0)
            if first_key == last_key:
                local[run == 0] += last_count
            last_key, last_count = _row_key(b, group_names, n - 1), int(local[-1])
            yield b.assign(_part=pid, _local=local)

    numbered = cut_lineage(ranged.mapInPandas(number, schema))
    counts = numbered.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *groups, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    o = offsets.select(
        F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{i}") for i, g in enumerate(groups)], "_offset"
    )
    o = broadcast_bounded(o)  # shuffle partitions x groups rows
    # Null group keys form a group of their own, so the keys match null-safely.
    cond = [numbered["_part"] == o["_o_part"]] + [numbered[g].eqNullSafe(o[f"_o_{i}"]) for i, g in enumerate(groups)]
    joined = numbered.join(o, cond, "left")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset", "_o_part", *[f"_o_{i}" for i in range(len(groups))]
    )


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[Column], values: dict[str, str], name: str = "seq") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group, and for each (column, total) of
    ``values`` the column's sum from the group's first row up to this one.

    ``order`` must make the order total, and group keys must not be null. Sums
    run within blocks of rows and start from the totals of the blocks before,
    so no task holds a whole group.
    """
    numbered = sequence_numbers(df, groups, order, name).withColumn("_block", F.floor((F.col(name) - 1) / BLOCK_ROWS))
    block = [*groups, "_block"]
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = numbered.groupBy(*block).agg(*[F.sum(c).alias(total) for c, total in values.items()])
    before = sums.select(*block, *[F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(f"_{total}") for total in values.values()])
    so_far = Window.partitionBy(*block).orderBy(name).rowsBetween(Window.unboundedPreceding, 0)
    within = numbered.select("*", *[F.sum(c).over(so_far).alias(total) for c, total in values.items()])
    joined = within.join(before, block)
    return joined.withColumns({total: F.col(total) + F.col(f"_{total}") for total in values.values()}).drop("_block", *[f"_{t}" for t in values.values()])
