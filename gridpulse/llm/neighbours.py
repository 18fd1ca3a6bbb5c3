"""Exact top-k search by integer inner product, with a KD-tree per shard.

Vectors are dealt over shards of bounded size, each with a tree of median
splits and tight bounding boxes. A query visits the nodes of a tree best
first, by the highest inner product that a box allows, and stops when that
falls below the k-th score it holds. Each query searches one shard first; the
k-th score found there goes along to all other shards.

Defined results: vectors that are null or hold a null or non-finite component
take no part; vectors of unequal length are compared as if the shorter one
ended in zeros; ties go to the smaller id; a query never finds its own id; rows that
repeat an id count once, with the smallest of their vectors.
Scores must fit into 64-bit integers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

LEAF_ROWS = 256
SHARD_ROWS = 16_384
SCALE = 64
RESULT = "query_id long, vec_id long, score long"


class KdTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        self.ids, self.vectors = ids, vectors
        self._build(np.arange(len(ids)), leaf_rows)

    def _build(self, rows: np.ndarray, leaf_rows: int) -> int:
        own, node = self.vectors[rows], len(self.rows)
        low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.rows.append(rows)
        self.children.append(None)
        if len(rows) > leaf_rows:
            order = np.argpartition(own[:, np.argmax(high - low)], len(rows) // 2)
            halves = np.split(rows[order], [len(rows) // 2])
            self.children[node] = (self._build(halves[0], leaf_rows), self._build(halves[1], leaf_rows))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product of each query with any point of each node's box."""
        return np.maximum(queries, 0) @ np.array(self.high).T + np.minimum(queries, 0) @ np.array(self.low).T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best rows that are not below ``floor``, best first."""
        ids, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if floor is not None and -bound < floor:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            rows = self.rows[node]
            found = (self.vectors[rows] @ query).astype(np.int64)
            good = self.ids[rows] != query_id
            if floor is not None:
                good &= found >= floor
            if good.any():
                ids, scores = np.concatenate([ids, self.ids[rows[good]]]), np.concatenate([scores, found[good]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    floor = int(scores[-1])
        return ids, scores


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if (vectors.map(len) == width).all():
        return np.stack(vectors.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


class Shard:
    """The stored vectors of a shard; their tree is built when the first query comes."""

    def __init__(self, rows: list[pd.DataFrame]):
        stored = pd.concat(rows, ignore_index=True)
        self.ids, self.width = stored["id"].to_numpy(np.int64), stored["vector"].map(len).max()
        self.vectors = _matrix(stored["vector"], self.width)
        self.largest = float(np.abs(self.vectors).max()) if self.width else 0.0
        self.trees: dict[type, KdTree] = {}

    def search(self, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        asked = _matrix(queries["vector"].map(lambda v: v[: self.width]), self.width)
        # Sums of floats are exact up to a limit, and much faster.
        kind = np.float64 if not self.width or float(np.abs(asked).max()) * self.largest * self.width < 2**53 else np.int64
        if kind not in self.trees:
            self.trees[kind] = KdTree(self.ids, self.vectors.astype(kind))
        tree, asked = self.trees[kind], asked.astype(kind)
        parts = []
        for query_id, query, bounds, floor in zip(queries["id"], asked, tree.bounds(asked), queries["floor"], strict=True):
            ids, scores = tree.search(query_id, query, bounds, k, None if pd.isna(floor) else int(floor))
            parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(parts, ignore_index=True)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def to_integers(vectors: str | Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null for a vector that takes no part."""
    vectors = F.col(vectors) if isinstance(vectors, str) else vectors
    usable = F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vectors, lambda x: F.floor(x.cast("double") * scale)))


def _search(stored: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Best rows for queries (shard, id, vector, floor) within their shard.

    Each shard's vectors arrive before its queries, which pass by in batches:
    a task holds one shard, however many queries there are.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, rows, shard = None, [], None
        for batch in batches:
            for (number, asked), part in batch.groupby(["shard", "asked"]):
                if number != current:
                    current, rows, shard = number, [], None
                if not asked:
                    rows.append(part[["id", "vector"]])
                elif rows:
                    shard = shard or Shard(rows)
                    yield shard.search(part, k)

    columns = ["shard", "asked", "id", "vector", "floor"]
    both = stored.withColumns({"asked": F.lit(False), "floor": F.lit(None).cast("long")}).select(*columns)
    both = both.union(queries.withColumn("asked", F.lit(True)).select(*columns))
    return both.repartition("shard").sortWithinPartitions("shard", "asked").mapInPandas(search, RESULT)


def top_k(df: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` best other rows for each row that ``is_query`` names: query_id, rank, vec_id, score."""
    numbers = df.select(F.col(id_col).cast("long").alias("id"), to_integers(vector).alias("vector"), is_query.alias("asked"))
    numbers = numbers.where("id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
    numbers = cut_lineage(numbers)
    shards = max(1, -(-numbers.count() // shard_rows))
    spread = lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(shards)).cast("int")

    stored = numbers.select("id", "vector", spread(0).alias("shard"))
    queries = numbers.where("asked").select("id", "vector", spread(1).alias("home"))
    first = _search(stored, queries.select("*", F.col("home").alias("shard"), F.lit(None).cast("long").alias("floor")), k)
    if shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    first = cut_lineage(first)
    floors = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    others = queries.join(floors, F.col("id") == F.col("query_id"), "left").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    rest = _search(stored, others.where("shard != home"), k)
    return _best(first.union(rest), k).select("query_id", "rank", "vec_id", "score")
