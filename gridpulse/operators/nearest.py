"""Exact nearest-neighbour joins in degree space, built from equi joins.

Spark has no spatial index, and an all-pairs join of points with cell centres
does not scale. These operators put both sides into square buckets and join
on (scope, bucket): a point meets only the candidates of its own and the eight
surrounding buckets. If the best candidate found lies within the bucket radius
it is the global nearest (anything closer would sit in the 3 x 3 block).
Points not settled at one radius move on to a radius four times larger, so a
point pays only for the candidates near it.

Far points (swapped or zero coordinates) would meet every candidate of their
region at the large radii. To bound that, candidates completely surrounded by
close neighbours are dropped at those radii: a centre with a neighbour within
``s`` in each of the eight 45-degree sectors around it can never be the
nearest of a point farther than ``s`` from it, so once every remaining point
is known to be farther than ``s`` from all candidates only the outline of each
lattice has to be searched. The result stays exact.

Ties are broken by the smaller candidate id (``min`` of ``struct(distance, id)``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..functions.geometry import distance_deg

_LARGEST_RADIUS = 1000.0  # degrees; larger than any distance between valid coordinates
_EDGE_MARGIN = 1.0001  # bucket side over radius, so float rounding at a bucket edge stays safe
BLOCK_CANDIDATES = 500
FEW_CANDIDATES = 12  # so many are compared by plain expressions, one for each


def _bucketed_candidates(cands: DataFrame, scope: Sequence[str], side: float) -> DataFrame:
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (
        cands.withColumn("_bx0", F.floor(F.col("_clat") / side))
        .withColumn("_by0", F.floor(F.col("_clng") / side))
        .withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .select(
            *scope,
            "_cid",
            "_clat",
            "_clng",
            (F.col("_bx0") + F.col("_dx")).alias("_bx"),
            (F.col("_by0") + F.col("_dy")).alias("_by"),
        )
    )


def _candidate_blocks(cands: DataFrame, scope: Sequence[str], side: float, most: int = BLOCK_CANDIDATES) -> DataFrame:
    """The candidates of each bucket's 3 x 3 block, in arrays of at most ``most``."""
    bucket = [*scope, "_bx", "_by"]
    place = F.row_number().over(Window.partitionBy(*bucket).orderBy("_cid"))
    many = F.count(F.lit(1)).over(Window.partitionBy(*bucket)) > most
    placed = _bucketed_candidates(cands, scope, side).withColumns({"_block": F.floor((place - 1) / most), "_many": many})
    return placed.groupBy(*bucket, "_block", "_many").agg(F.collect_list(F.struct("_cid", "_clat", "_clng")).alias("_cands"))


def _nearest_of_array() -> Column:
    """(distance, id) of the candidate in ``_cands`` nearest to ``_plat``, ``_plng``; ties go to the smaller id."""

    def measured(c: Column) -> Column:
        distance = distance_deg(F.col("_plat"), F.col("_plng"), c["_clat"], c["_clng"])
        return F.when(c["_cid"].isNotNull(), F.struct(distance.alias("d"), c["_cid"].alias("id")))

    return F.array_min(F.transform("_cands", measured)).alias("_best")


def nearest_nearby(rows: DataFrame, candidates: DataFrame, scope: Sequence[str], *, cand_xy: tuple[str, str], cand_id: str, radius: float, where: Column | None = None) -> DataFrame:
    """``rows`` (with ``lat``, ``lng``) and ``nearest_id``: the nearest candidate, if it lies within ``radius``.
    Only rows that fulfil ``where`` are searched.

    Rows are neither grouped nor joined back, so this suits many rows of which
    most lie near a candidate. Where more than FEW_CANDIDATES are crowded, rows
    are left to ``nearest`` and get a null.
    """
    side = radius * _EDGE_MARGIN
    cands = candidates.select(*scope, F.col(cand_id).alias("_cid"), F.col(cand_xy[0]).alias("_clat"), F.col(cand_xy[1]).alias("_clng"))
    few = _candidate_blocks(cands.where("_clat IS NOT NULL AND _clng IS NOT NULL"), scope, side, FEW_CANDIDATES).where("NOT _many")
    places = range(FEW_CANDIDATES)
    # In the order of their ids, so that the first of several equally near has the smallest.
    ordered = few.withColumn("_cands", F.sort_array("_cands"))
    positions = [F.get("_cands", F.lit(i))[c].alias(f"{c}{i}") for i in places for c in ("_clat", "_clng")]
    blocks = cut_lineage(ordered.select(*scope, "_bx", "_by", F.col("_cands._cid").alias("_cids"), *positions))
    lat = F.col("lat") if where is None else F.when(where, F.col("lat"))
    placed = rows.withColumns({"_plat": F.col("lat"), "_plng": F.col("lng"), "_bx": F.floor(lat / side), "_by": F.floor(F.col("lng") / side)})
    met = placed.join(blocks, [*scope, "_bx", "_by"], "left")
    distances = [distance_deg(F.col("_plat"), F.col("_plng"), F.col(f"_clat{i}"), F.col(f"_clng{i}")).alias(f"_d{i}") for i in places]
    measured = met.select(*rows.columns, "_cids", *distances)
    least = measured.withColumn("_least", F.least(*[f"_d{i}" for i in places]))
    first = F.coalesce(*[F.when(F.col(f"_d{i}") == F.col("_least"), F.lit(i)) for i in places])
    return least.select(*rows.columns, F.when(F.col("_least") <= radius, F.get("_cids", first)).alias("nearest_id"))


def _best_within(points: DataFrame, cands: DataFrame, scope: Sequence[str], radius: float) -> DataFrame:
    """Per point, the closest candidate of the 3 x 3 bucket block of side ~radius
    (null when the block is empty).

    A point meets arrays of candidates, not one row for each. Only points of
    buckets with more than one array have their best ones compared by a shuffle.
    """
    side = radius * _EDGE_MARGIN
    pts = points.withColumn("_bx", F.floor(F.col("_plat") / side)).withColumn(
        "_by", F.floor(F.col("_plng") / side)
    )

    joined = pts.join(cut_lineage(_candidate_blocks(cands, scope, side)), [*scope, "_bx", "_by"], "left")
    several = F.coalesce(F.col("_many"), F.lit(False))
    alone = joined.where(~several).select(*scope, "_plat", "_plng", _nearest_of_array())
    compared = joined.where(several).select(*scope, "_plat", "_plng", _nearest_of_array()).groupBy(*scope, "_plat", "_plng").agg(F.min("_best").alias("_best"))
    return alone.union(compared).select(
        *scope, "_plat", "_plng", F.col("_best.id").alias("_nid"), F.col("_best.d").alias("_dist")
    )


def pairs_within(points: DataFrame, cands: DataFrame, scope: Sequence[str], radius: float) -> DataFrame:
    """All pairs of a point and a candidate of its scope at most ``radius`` degrees apart.

    Both sides have columns scope, id, lat and lng. Returns scope, point_id,
    cand_id and distance. A point meets only the candidates of its own and the
    eight surrounding buckets.
    """
    side = radius * _EDGE_MARGIN
    pts = points.select(
        *scope,
        F.col("id").alias("point_id"),
        F.col("lat").alias("_plat"),
        F.col("lng").alias("_plng"),
        F.floor(F.col("lat") / side).alias("_bx"),
        F.floor(F.col("lng") / side).alias("_by"),
    )
    others = cands.select(*scope, F.col("id").alias("_cid"), F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    met = pts.join(_bucketed_candidates(others, scope, side), [*scope, "_bx", "_by"])
    distance = distance_deg(F.col("_plat"), F.col("_plng"), F.col("_clat"), F.col("_clng"))
    return met.select(*scope, "point_id", F.col("_cid").alias("cand_id"), distance.alias("distance")).where(F.col("distance") <= radius)


def outline_candidates(
    cands: DataFrame, scope: Sequence[str], enclosure: float
) -> DataFrame:
    """Candidates that are not enclosed by neighbours within ``enclosure`` in
    all eight sectors (expects columns scope, _cid, _clat, _clng)."""
    side = enclosure * _EDGE_MARGIN
    me = cands.withColumn("_bx", F.floor(F.col("_clat") / side)).withColumn(
        "_by", F.floor(F.col("_clng") / side)
    )
    other = _bucketed_candidates(cands, scope, side).select(
        *scope,
        F.col("_cid").alias("_oid"),
        F.col("_clat").alias("_olat"),
        F.col("_clng").alias("_olng"),
        "_bx",
        "_by",
    )
    pairs = me.join(other, [*scope, "_bx", "_by"], "inner")
    d = distance_deg(F.col("_clat"), F.col("_clng"), F.col("_olat"), F.col("_olng"))
    angle = F.atan2(F.col("_olng") - F.col("_clng"), F.col("_olat") - F.col("_clat"))
    sector = F.pmod(F.floor((angle + math.pi / 8) / (math.pi / 4)), F.lit(8))
    enclosed = (
        pairs.filter((d > 0) & (d <= enclosure))
        .groupBy(*scope, "_cid")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), sector.cast("int"))).alias("_sectors"))
        .filter(F.col("_sectors") == 255)
        .select(*scope, "_cid")
    )
    return cands.join(enclosed, [*scope, "_cid"], "left_anti")


def nearest(
    points: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str],
    *,
    point_xy: tuple[str, str] = ("lat", "lng"),
    cand_xy: tuple[str, str] = ("lat", "lng"),
    cand_id: str,
    first_radius: float,
    enclosure: float | None = None,
    within: float | None = None,
) -> DataFrame:
    """Nearest candidate of the same scope for every distinct point position.

    Returns one row per distinct (scope, lat, lng) of ``points`` with non-null
    coordinates and at least one candidate in its scope: scope columns,
    ``lat``, ``lng``, ``nearest_id`` and ``distance``. Callers join it back to
    their rows; repeated positions (a hot place) are searched once.

    ``enclosure``: when given, radii beyond it search only the outline of the
    candidate set (see module notes); use it for dense lattices.
    ``within``: the largest distance of interest; positions without a candidate
    that near give no row.
    """
    plat, plng = point_xy
    clat, clng = cand_xy
    cands = (
        candidates.filter(F.col(clat).isNotNull() & F.col(clng).isNotNull())
        .select(*scope, F.col(cand_id).alias("_cid"), F.col(clat).alias("_clat"), F.col(clng).alias("_clng"))
    )
    if not scope:
        raise ValueError("nearest needs at least one scope column")
    # The candidates are read once per radius: materialise them in the
    # checkpoint folder, which also keeps each radius' plan short. The outline
    # is only built when far points are left over.
    cands = cut_lineage(cands)
    scopes = cands.select(*scope).distinct()
    remaining = (
        points.filter(F.col(plat).isNotNull() & F.col(plng).isNotNull())
        .select(*scope, F.col(plat).alias("_plat"), F.col(plng).alias("_plng"))
        .distinct()
        .join(scopes, list(scope), "left_semi")
    )
    settled: list[DataFrame] = []
    widest = _LARGEST_RADIUS if within is None else within
    radius = first_radius
    # Near radii run one after another: each settles most of what is left.
    while True:
        best = cut_lineage(_best_within(remaining, cands, scope, radius))
        done = F.col("_dist") <= radius
        settled.append(best.filter(done))
        remaining = best.filter(~F.coalesce(done, F.lit(False))).select(*scope, "_plat", "_plng")
        if remaining.isEmpty():
            break
        if enclosure is not None and radius >= enclosure:
            break
        if radius >= widest:
            break
        radius *= 4.0
    if enclosure is not None and radius < widest and not remaining.isEmpty():
        outline = cut_lineage(outline_candidates(cands, scope, enclosure))
        # Far points are few and meet the whole outline at the widest radius, once.
        # Callers join the result to several tables, so it is written like the rest.
        far = cut_lineage(_best_within(remaining, outline, scope, widest))
        settled.append(far.filter(F.col("_dist").isNotNull()))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    if within is not None:
        out = out.where(F.col("_dist") <= within)
    return out.select(
        *scope,
        F.col("_plat").alias(plat),
        F.col("_plng").alias(plng),
        F.col("_nid").alias("nearest_id"),
        F.col("_dist").alias("distance"),
    )
