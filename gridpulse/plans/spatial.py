"""Spatial jobs: snapping rows to cells, nearest cells and stations, boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import KM_PER_DEGREE
from ..operators.joins import broadcast_bounded
from ..operators.nearest import nearest, nearest_nearby
from ..session import cut_lineage
from . import contracts

SNAP_RADIUS_DEG = 0.03  # about 3 km: farther rows belong to no cell
# Search radii for the 100 m lattice. No point of a cell lies farther than the
# first from its centre, so a point inside the lattice meets few centres.
# Centres with neighbours on all sides within the enclosure distance are left
# out of the wide searches.
CELL_FIRST_RADIUS = 0.0008
CELL_ENCLOSURE = 4 * CELL_FIRST_RADIUS
STATION_FIRST_RADIUS = 0.01

SOURCE_TICKET = "enforcement"
SOURCE_APARTMENT = "apartment"
SOURCE_STATION = "station"


def nearest_cells(points: DataFrame, centres: DataFrame, within: float | None = None) -> DataFrame:
    """Nearest cell centre of the same region for each distinct (region, lat, lng), at most ``within`` away."""
    return nearest(
        points,
        centres,
        ["region_code"],
        cand_xy=("center_lat", "center_lng"),
        cand_id="grid_code",
        first_radius=CELL_FIRST_RADIUS,
        enclosure=CELL_ENCLOSURE,
        within=within,
    ).withColumnRenamed("nearest_id", "nearest_grid")


def with_own_cells(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Rows without a cell get the one that they lie in; those outside every cell stay for a wider search."""
    others = [c for c in rows.columns if c != "grid_code"]
    positions = rows.select(*others, F.col("grid_code").alias("_given"))
    met = nearest_nearby(
        positions,
        centres,
        ["region_code"],
        cand_xy=("center_lat", "center_lng"),
        cand_id="grid_code",
        radius=CELL_FIRST_RADIUS,
        where=F.col("_given").isNull(),
    )
    return met.select(*[F.coalesce("_given", "nearest_id").alias(c) if c == "grid_code" else F.col(c) for c in rows.columns])


def _needs_search(df: DataFrame) -> DataFrame:
    return df.filter(F.col("grid_code").isNull()).select("region_code", "lat", "lng")


def attach_cells(df: DataFrame, found: DataFrame, radius: float = SNAP_RADIUS_DEG) -> DataFrame:
    """Apply nearest-cell results to rows with region_code, lat, lng, grid_code.

    A row with a grid_code keeps it (distance null). Otherwise the nearest
    centre of its region is taken when within ``radius`` (inclusive); the
    distance is reported either way. Missing coordinates give nulls. All other
    columns are kept. Only rows that a search can have settled are joined: the
    others would all meet on the key of a missing position.
    """
    searched = F.col("grid_code").isNull() & F.col("region_code").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    near = F.when(F.col("distance") <= radius, F.col("nearest_grid")).alias("grid_code")
    kept = [c for c in df.columns if c != "grid_code"]
    matched = df.where(searched).drop("grid_code").join(found, ["region_code", "lat", "lng"], "left").select(*kept, near, "distance")
    return matched.union(df.where(~searched).select(*kept, "grid_code", F.lit(None).cast("double").alias("distance")))


def snap_frames(centres: DataFrame, *frames: DataFrame, radius: float = SNAP_RADIUS_DEG) -> list[DataFrame]:
    """Snap several row sets with one nearest-cell search over their distinct positions.

    Cells beyond ``radius`` are not searched: rows that far from any have no distance."""
    positions = _needs_search(frames[0])
    for f in frames[1:]:
        positions = positions.unionByName(_needs_search(f))
    found = nearest_cells(positions, centres, within=radius)
    return [attach_cells(f, found, radius) for f in frames]


def snap_rows(rows: DataFrame, centres: DataFrame, radius: float = SNAP_RADIUS_DEG) -> DataFrame:
    """Snap rows and tell every distance, also of those too far from any cell."""
    return attach_cells(rows, nearest_cells(_needs_search(rows), centres), radius)


def ticket_rows(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        F.lit(SOURCE_TICKET).alias("source"),
        F.col("event_id").cast("string").alias("id"),
        "region_code",
        "lat",
        "lng",
        "grid_code",
    )


def apartment_rows(apartments: DataFrame) -> DataFrame:
    return apartments.select(
        F.lit(SOURCE_APARTMENT).alias("source"),
        F.col("kapt_code").alias("id"),
        "region_code",
        "lat",
        "lng",
        F.lit(None).cast("string").alias("grid_code"),
    )


def station_rows(stations: DataFrame) -> DataFrame:
    return stations.select(
        F.lit(SOURCE_STATION).alias("source"),
        F.col("station_code").cast("string").alias("id"),
        "region_code",
        "lat",
        "lng",
        F.lit(None).cast("string").alias("grid_code"),
    )


def snap_to_grid(tickets: DataFrame, apartments: DataFrame, centres: DataFrame) -> DataFrame:
    """Snap tickets and apartments. The narrow rows are written once: they
    feed both the search over distinct positions and the join back, and
    deduplicating the tickets twice would shuffle the largest table twice."""
    rows = cut_lineage(ticket_rows(tickets).unionByName(apartment_rows(apartments)))
    return snap_rows(rows, centres).select("source", "id", "region_code", "grid_code", "distance")


def nearest_cell_unbounded(apartments: DataFrame, centres: DataFrame) -> DataFrame:
    pts = apartments.filter(
        F.col("region_code").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )
    found = nearest_cells(pts, centres)
    return pts.join(found, ["region_code", "lat", "lng"], "inner").select(
        "kapt_code",
        "region_code",
        F.col("nearest_grid").alias("grid_code"),
        F.col("distance").alias("distance_deg"),
        (F.col("distance") * KM_PER_DEGREE).alias("distance_km"),
    )


class DistanceLimitError(ValueError):
    pass


def nearest_cell_checked(
    apartments: DataFrame, centres: DataFrame, reject_deg: float = SNAP_RADIUS_DEG
) -> DataFrame:
    """Nearest cells of apartments; fails when any lies beyond ``reject_deg``."""
    rows = nearest_cell_unbounded(apartments, centres).select(
        "kapt_code", "region_code", "grid_code", "distance_deg"
    )
    far = rows.filter(F.col("distance_deg") > reject_deg).persist()
    n = far.count()
    if n:
        sample = [r["kapt_code"] for r in far.select("kapt_code").orderBy("kapt_code").limit(5).collect()]
        far.unpersist()
        raise DistanceLimitError(
            f"{n} apartments lie farther than {reject_deg} degrees from every cell, e.g. {', '.join(sample)}"
        )
    far.unpersist()
    return rows


def nearest_station_overall(stations: DataFrame, centres: DataFrame) -> DataFrame:
    """Nearest station of the region for every cell (ties: smaller station_code)."""
    centres = cut_lineage(centres)  # searched and joined back: computed once
    found = nearest(
        centres,
        stations,
        ["region_code"],
        point_xy=("center_lat", "center_lng"),
        cand_id="station_code",
        first_radius=STATION_FIRST_RADIUS,
    )
    return centres.join(found, ["region_code", "center_lat", "center_lng"], "inner").select(
        "region_code", "grid_code", F.col("nearest_id").alias("station_code"), "distance"
    )


def nearest_station_per_hour(reporting: DataFrame, centres: DataFrame) -> DataFrame:
    """Nearest reporting station per cell, month and hour.

    ``reporting``: region_code, station_code, lat, lng, analysis_month,
    hour_of_day (one row per station reporting in that month and hour).

    Most month-hours share the same set of reporting stations, so the search
    runs once per distinct station set and cell and is then spread back over
    the month-hours of that set.
    """
    # Both inputs are read several times below and are small (stations x
    # month-hours, one row per cell): write them once instead of recomputing.
    reporting = cut_lineage(reporting)
    centres = cut_lineage(centres)
    month_hour = ["analysis_month", "hour_of_day"]
    members_at = reporting.groupBy("region_code", *month_hour).agg(F.sort_array(F.collect_set("station_code")).alias("_members"))
    # A set is named by the first month and hour that has it, so its name stays
    # short however many stations it holds.
    first = F.min(F.col("analysis_month") * 24 + F.col("hour_of_day")).alias("set_id")
    sets = cut_lineage(members_at.groupBy("region_code", "_members").agg(first, F.collect_list(F.struct(*month_hour)).alias("_times")))
    members = sets.select("region_code", "set_id", F.explode("_members").alias("station_code")).join(
        reporting.select("region_code", "station_code", "lat", "lng").distinct(), ["region_code", "station_code"]
    )
    cells = centres.join(broadcast_bounded(sets.select("region_code", "set_id")), "region_code")
    found = nearest(
        cells,
        members,
        ["region_code", "set_id"],
        point_xy=("center_lat", "center_lng"),
        cand_id="station_code",
        first_radius=STATION_FIRST_RADIUS,
    )
    per_set = cells.join(found, ["region_code", "set_id", "center_lat", "center_lng"], "inner").select(
        "region_code", "grid_code", "set_id", F.col("nearest_id").alias("station_code"), "distance"
    )
    times = sets.select("region_code", "set_id", F.explode("_times").alias("_time")).select("region_code", "set_id", "_time.*")
    return per_set.join(broadcast_bounded(times), ["region_code", "set_id"]).select(
        "region_code", "grid_code", *month_hour, "station_code", "distance"
    )


def lattice_boxes(centres_or_geometry: DataFrame, use_centres: bool = False) -> DataFrame:
    """Per region box: lattice bounds, or the bounds of the cell centres."""
    if use_centres:
        return centres_or_geometry.groupBy("region_code").agg(
            F.min("center_lat").alias("min_lat"),
            F.max("center_lat").alias("max_lat"),
            F.min("center_lng").alias("min_lng"),
            F.max("center_lng").alias("max_lng"),
        )
    return centres_or_geometry.groupBy("region_code").agg(
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
        F.min("min_lng").alias("min_lng"),
        F.max("max_lng").alias("max_lng"),
    )


def inside_box(lat, lng):
    return lat.between(F.col("_b_min_lat"), F.col("_b_max_lat")) & lng.between(
        F.col("_b_min_lng"), F.col("_b_max_lng")
    )


def _boxes(boxes: DataFrame) -> DataFrame:
    return broadcast_bounded(
        boxes.select(
            "region_code",
            F.col("min_lat").alias("_b_min_lat"),
            F.col("max_lat").alias("_b_max_lat"),
            F.col("min_lng").alias("_b_min_lng"),
            F.col("max_lng").alias("_b_max_lng"),
        )
    )


def region_bbox_filter(tickets: DataFrame, boxes: DataFrame) -> DataFrame:
    t = tickets.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return (
        t.join(_boxes(boxes), "region_code")
        .filter(inside_box(F.col("lat"), F.col("lng")))
        .select("event_id", "region_code", "lat", "lng")
    )


def outside_bbox_flags(apartments: DataFrame, boxes: DataFrame) -> DataFrame:
    a = apartments.filter(F.col("region_code").isNotNull())
    flag = F.when(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("_b_min_lat").isNotNull(),
        ~inside_box(F.col("lat"), F.col("lng")),
    )
    return a.join(_boxes(boxes), "region_code", "left").select("kapt_code", "region_code", flag.alias("outside"))


def snap_distance_summary(snapped: DataFrame, radius: float = SNAP_RADIUS_DEG) -> DataFrame:
    ok = snapped.filter(F.col("distance").isNotNull() & (F.col("distance") <= radius) & F.col("grid_code").isNotNull())
    km = F.col("distance") * KM_PER_DEGREE
    return ok.groupBy("region_code", "source").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(km).alias("min_km"),
        F.avg(km).alias("mean_km"),
        F.max(km).alias("max_km"),
    )


def centres_of(polygons: DataFrame) -> DataFrame:
    return contracts.cell_centres(polygons)
