"""The 24-hour parking-pressure risk index and its inputs.

Everything is computed for all regions at once with region_code in every key;
normalisation scopes are (region, year, month) for the regional model and
(region) for the older log-demand model. Min-max bounds are computed by small
aggregates and broadcast back, so no window ever puts a whole region into one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..operators.joins import broadcast_bounded
from ..operators.selection import active_cells, simple_active_cells, tickets_per_row
from . import contracts, spatial
from .prepare import Prepared

ANALYSIS_YEAR = contracts.ANALYSIS_YEAR

# Traffic congestion weight by hour of day 0..23 (regional model).
TRAFFIC_WEIGHTS = (
    0.15, 0.10, 0.08, 0.06, 0.08, 0.18, 0.45, 0.75, 1.00, 0.85, 0.65, 0.58,
    0.55, 0.52, 0.55, 0.65, 0.78, 0.95, 0.90, 0.75, 0.58, 0.42, 0.30, 0.22,
)
# Score weights of supply shortage, demand pressure, traffic and environment.
W_SUPPLY, W_DEMAND, W_TRAFFIC, W_ENV = 0.35, 0.25, 0.15, 0.25


class RiskInputError(ValueError):
    pass


def minmax_bounds(df: DataFrame, scope: list[str], columns: list[str]) -> DataFrame:
    return df.groupBy(*scope).agg(
        *[F.min(c).alias(f"{c}_lo") for c in columns], *[F.max(c).alias(f"{c}_hi") for c in columns]
    )


def minmax(c: str, eps: float = 0.0) -> Column:
    """(x - min) / (max - min [+ eps]); 0 when max = min (needs <c>_lo/_hi)."""
    lo, hi = F.col(f"{c}_lo"), F.col(f"{c}_hi")
    if eps:
        return (F.col(c) - lo) / (hi - lo + F.lit(eps))
    return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))


def with_minmax(df: DataFrame, scope: list[str], columns: list[str], eps: float = 0.0) -> DataFrame:
    """Replace columns by their min-max scaled values within ``scope``."""
    b = broadcast_bounded(minmax_bounds(df, scope, columns))
    out = df.join(b, scope, "left")
    for c in columns:
        out = out.withColumn(c, minmax(c, eps))
    return out.drop(*[f"{c}_{s}" for c in columns for s in ("lo", "hi")])


def traffic_weight(hour: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in TRAFFIC_WEIGHTS]), hour + 1)


def hours() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")


# ----------------------------------------------------------------- demand/supply
def year_tickets(p: Prepared, year: int) -> DataFrame:
    return p.tickets.filter(F.year("enforced_at") == year).withColumn(
        "analysis_month", F.month("enforced_at")
    )


def ticket_months(p: Prepared, year: int) -> DataFrame:
    return (
        year_tickets(p, year)
        .filter(F.col("grid_code").isNotNull())
        .select("region_code", "analysis_month")
        .distinct()
    )


def demand_counts(p: Prepared, kept: DataFrame, year: int = ANALYSIS_YEAR) -> DataFrame:
    """Per region, month with a snapped ticket, and kept cell: distinct tickets (0 if none)."""
    months = broadcast_bounded(ticket_months(p, year))
    counts = (
        year_tickets(p, year)
        .filter(F.col("grid_code").isNotNull())
        .groupBy("region_code", "analysis_month", "grid_code")
        .agg(F.sum(tickets_per_row(p.tickets)).alias("tickets"))
    )
    spine = kept.select("region_code", "grid_code").join(months, "region_code")
    return spine.join(counts, ["region_code", "analysis_month", "grid_code"], "left").select(
        "region_code", "analysis_month", "grid_code", F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets")
    )


def supply_per_cell(apartments: DataFrame) -> DataFrame:
    """Per region and cell with at least one complex: counts and sums."""
    return (
        apartments.filter(F.col("grid_code").isNotNull())
        .groupBy("region_code", "grid_code")
        .agg(
            F.count(F.lit(1)).alias("complexes"),
            F.count_if(F.col("is_open") == "Y").alias("open_complexes"),
            F.sum("open_count").cast("long").alias("open_count"),
            F.sum("total_parking").cast("long").alias("total_parking"),
        )
    )


# -------------------------------------------------------------------------- air
def air_rows(air_contract: DataFrame) -> DataFrame:
    """Air contract rows with nulls filled by the month's hour mean, then month mean."""
    from ..operators.impute import tiered_fill

    tiers = [["region_code", "analysis_month", "hour_of_day"], ["region_code", "analysis_month"]]
    return tiered_fill(air_contract, ["no2", "co"], tiers).drop("no2_tier", "co_tier")


def uncovered_hours(air: DataFrame, months: DataFrame) -> DataFrame:
    """Hours of the given (region, month) rows without a reporting station."""
    present = air.select("region_code", "analysis_month", "hour_of_day").distinct()
    wanted = months.select("region_code", "analysis_month", hours())
    return wanted.join(present, ["region_code", "analysis_month", "hour_of_day"], "left_anti")


def check_hours_covered(air: DataFrame, months: DataFrame) -> None:
    """Fail when a scored (region, month) has an hour without a reporting station."""
    bad = uncovered_hours(air, months).orderBy("region_code", "analysis_month", "hour_of_day").limit(5).collect()
    if bad:
        detail = ", ".join(f"{b['region_code']} month {b['analysis_month']} hour {b['hour_of_day']}" for b in bad)
        raise RiskInputError(f"no reporting air station for: {detail}")


def index_months(p: Prepared, air: DataFrame, year: int = ANALYSIS_YEAR) -> DataFrame:
    """(region, month) rows that have both a snapped ticket and an air row."""
    return ticket_months(p, year).join(air.select("region_code", "analysis_month").distinct(), ["region_code", "analysis_month"])


def scorable(p: Prepared, air: DataFrame, year: int = ANALYSIS_YEAR) -> Prepared:
    """The inputs of the regions whose index can be computed, for jobs in which
    one region's gaps must not stop the others."""
    months = cut_lineage(index_months(p, air, year))
    failing = uncovered_hours(air, months).select("region_code").distinct()
    regions = cut_lineage(months.select("region_code").distinct().join(failing, "region_code", "left_anti"))
    own = [df.join(broadcast_bounded(regions), "region_code", "left_semi") for df in (p.tickets, p.apartments, p.stations, p.cells)]
    return Prepared(*own)


def cell_air(air: DataFrame, kept: DataFrame, cells: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """no2 and co of the nearest reporting station per kept cell, month and hour."""
    if months is not None:
        air = air.join(broadcast_bounded(months), ["region_code", "analysis_month"], "left_semi")
    centres = cells.join(kept.select("region_code", "grid_code"), ["region_code", "grid_code"], "left_semi").select(
        "region_code", "grid_code", "center_lat", "center_lng"
    )
    reporting = air.select("region_code", "station_code", "lat", "lng", "analysis_month", "hour_of_day")
    nearest = spatial.nearest_station_per_hour(reporting, centres)
    values = air.select("station_code", "analysis_month", "hour_of_day", "no2", "co")
    return nearest.join(values, ["station_code", "analysis_month", "hour_of_day"], "left")


def grid_env(air: DataFrame, kept: DataFrame, cells: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Per kept cell, month and hour: nearest reporting station's no2, co and
    env_sensitivity = 0.5 mm(no2) + 0.5 mm(co) within (region, month)."""
    rows = cell_air(air, kept, cells, months)
    used = rows.select("region_code", "analysis_month", "no2", "co")
    bounds = broadcast_bounded(minmax_bounds(used, ["region_code", "analysis_month"], ["no2", "co"]))
    return rows.join(bounds, ["region_code", "analysis_month"], "left").select(
        "region_code",
        "grid_code",
        "analysis_month",
        "hour_of_day",
        "no2",
        "co",
        (0.5 * minmax("no2") + 0.5 * minmax("co")).alias("env_sensitivity"),
    )


# ------------------------------------------------------------------------- index
RISK_COLUMNS = (
    "pipeline_run_id",
    "region_code",
    "grid_code",
    "analysis_year",
    "analysis_month",
    "hour_of_day",
    "demand_pressure",
    "supply_shortage",
    "traffic_congest",
    "env_sensitivity",
    "risk_score",
)


def weighted_score() -> Column:
    """Score from 0 to 100 of the four components."""
    return 100.0 * (
        W_SUPPLY * F.col("supply_shortage")
        + W_DEMAND * F.col("demand_pressure")
        + W_TRAFFIC * F.col("traffic_congest")
        + W_ENV * F.col("env_sensitivity")
    )


def regional_risk(
    p: Prepared,
    air_contract: DataFrame,
    kept: DataFrame,
    year: int = ANALYSIS_YEAR,
    run_ids: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """The regional risk index for every region in the inputs.

    ``kept``: active cells (region_code, grid_code). ``run_ids``: region_code,
    pipeline_run_id (default '<region>-<year>'). ``only``: (region_code,
    analysis_month) rows to score; the inputs of all months are checked.
    """
    air = air_rows(air_contract)
    months = cut_lineage(index_months(p, air, year))
    regions_kept = kept.select("region_code").distinct()
    lacking = regions_kept.join(months, "region_code", "left_anti").orderBy("region_code").limit(5).collect()
    if lacking:
        raise RiskInputError(
            "no month common to tickets and air for: " + ", ".join(r["region_code"] for r in lacking)
        )
    check_hours_covered(air, months)
    if only is not None:
        months = months.join(broadcast_bounded(only), ["region_code", "analysis_month"], "left_semi")

    demand = with_minmax(
        demand_counts(p, kept, year)
        .join(F.broadcast(months), ["region_code", "analysis_month"], "left_semi")
        .withColumn("demand", F.col("tickets").cast("double")),
        ["region_code", "analysis_month"],
        ["demand"],
    )
    supply = supply_per_cell(p.apartments).select("region_code", "grid_code", "open_count")
    supply = kept.select("region_code", "grid_code").join(supply, ["region_code", "grid_code"], "left").select(
        "region_code", "grid_code", F.coalesce(F.col("open_count"), F.lit(0)).cast("double").alias("supply")
    )
    supply = with_minmax(supply, ["region_code"], ["supply"])
    cell_month = demand.join(supply, ["region_code", "grid_code"], "left").select(
        "region_code", "analysis_month", "grid_code", "demand", (1.0 - F.col("supply")).alias("supply_shortage")
    )
    env = grid_env(air, kept, p.cells, months)
    if run_ids is None:
        ids = F.concat(F.col("region_code"), F.lit(f"-{year}"))
    else:
        env = env.join(broadcast_bounded(run_ids), "region_code", "left")
        ids = F.col("pipeline_run_id")
    rows = env.join(cell_month, ["region_code", "analysis_month", "grid_code"], "inner")
    traffic = traffic_weight(F.col("hour_of_day"))
    return (
        rows.select(
            ids.alias("pipeline_run_id"),
            "region_code",
            "grid_code",
            F.lit(year).alias("analysis_year"),
            F.col("analysis_month").cast("int"),
            F.col("hour_of_day").cast("int"),
            F.col("demand").alias("demand_pressure"),
            "supply_shortage",
            traffic.alias("traffic_congest"),
            "env_sensitivity",
        )
        .withColumn("risk_score", weighted_score())
        .select(*RISK_COLUMNS)
    )


def regional_risk_from_tables(p: Prepared, t, year: int = ANALYSIS_YEAR, min_tickets: int = 50) -> DataFrame:
    """The index from prepared inputs. The snapped tickets (only the columns
    the index reads) and the air contract are each read several times, so
    both are written once to the checkpoint folder instead of being parsed,
    deduplicated and snapped again for every use."""
    tickets = cut_lineage(p.tickets.select("region_code", "grid_code", "enforced_at", tickets_per_row(p.tickets).alias("tickets")))
    p = Prepared(tickets, p.apartments, p.stations, p.cells)
    kept = cut_lineage(active_cells(p.cells, p.tickets, p.apartments, p.stations, min_tickets))
    air = cut_lineage(contracts.air_contract(t.air_readings, t.air_stations, year))
    return regional_risk(p, air, kept, year)


# --------------------------------------------------------------- log-demand model
def log_hour_weight(hour: Column) -> Column:
    """Hour weight of the older model: night 0.7, shoulder 0.8, peaks 1.3, day 1.0."""
    return (
        F.when((hour <= 5) | (hour >= 22), F.lit(0.7))
        .when((hour == 6) | (hour == 21), F.lit(0.8))
        .when(((hour >= 7) & (hour <= 9)) | ((hour >= 17) & (hour <= 20)), F.lit(1.3))
        .otherwise(F.lit(1.0))
    )


MINMAX_EPS = 0.000001
NO2_CEILING = 0.075
CO_CEILING = 1.79


def log_demand_risk(p: Prepared, readings: DataFrame, stations: DataFrame, year: int = ANALYSIS_YEAR) -> DataFrame:
    """The older model, per region without a month split (see module notes).

    The snapped tickets are read twice (active cells, yearly counts), so the
    columns used are written once to the checkpoint folder.
    """
    tickets = cut_lineage(p.tickets.select("event_id", "region_code", "grid_code", "enforced_at"))
    p = Prepared(tickets, p.apartments, p.stations, p.cells)
    cells = cut_lineage(simple_active_cells(p.cells, p.tickets, p.apartments))
    counts = (
        year_tickets(p, year)
        .filter(F.col("grid_code").isNotNull())
        .groupBy("region_code", "grid_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    supply = supply_per_cell(p.apartments).select("region_code", "grid_code", "open_count")
    base = (
        cells.join(counts, ["region_code", "grid_code"], "left")
        .join(supply, ["region_code", "grid_code"], "left")
        .select(
            "region_code",
            "grid_code",
            F.log1p(F.coalesce(F.col("n"), F.lit(0)).cast("double")).alias("demand"),
            F.coalesce(F.col("open_count"), F.lit(0)).cast("double").alias("supply"),
        )
    )
    base = with_minmax(base, ["region_code"], ["demand", "supply"], eps=MINMAX_EPS)
    centres = p.cells.join(cells, ["region_code", "grid_code"], "left_semi")
    near = spatial.nearest_station_overall(stations, centres).select("region_code", "grid_code", "station_code")
    r = contracts.air_readings(readings).filter(F.col("analysis_year") == year)
    st_hour = r.groupBy("station_code", "hour_of_day").agg(F.avg("no2").alias("no2"), F.avg("co").alias("co"))
    reg_hour = (
        contracts.with_station(r, stations)
        .groupBy("region_code", "hour_of_day")
        .agg(F.avg("no2").alias("no2_r"), F.avg("co").alias("co_r"))
    )
    rows = (
        base.join(near, ["region_code", "grid_code"], "left")
        .select("*", hours())
        .join(st_hour, ["station_code", "hour_of_day"], "left")
        .join(broadcast_bounded(reg_hour), ["region_code", "hour_of_day"], "left")
    )
    no2 = F.coalesce(F.col("no2"), F.col("no2_r"))
    co = F.coalesce(F.col("co"), F.col("co_r"))
    env_raw = 0.6 * no2 / NO2_CEILING + 0.4 * co / CO_CEILING
    env = F.when(env_raw.isNotNull(), F.least(F.lit(1.0), env_raw))
    traffic_raw = F.col("demand") * log_hour_weight(F.col("hour_of_day")) / 1.3
    traffic = F.when(traffic_raw.isNotNull(), F.least(F.lit(1.0), traffic_raw))
    out = rows.select(
        "region_code",
        "grid_code",
        F.col("hour_of_day").cast("int"),
        F.col("demand").alias("demand_pressure"),
        (1.0 - F.col("supply")).alias("supply_shortage"),
        traffic.alias("traffic_congest"),
        env.alias("env_sensitivity"),
    )
    score = 100.0 * (
        W_SUPPLY * F.col("supply_shortage")
        + W_DEMAND * F.col("demand_pressure")
        + W_TRAFFIC * F.col("traffic_congest")
        + W_ENV * F.col("env_sensitivity")
    )
    return out.select(
        "region_code",
        "grid_code",
        "hour_of_day",
        F.bround("demand_pressure", 4).alias("demand_pressure"),
        F.bround("supply_shortage", 4).alias("supply_shortage"),
        F.bround("traffic_congest", 4).alias("traffic_congest"),
        F.bround("env_sensitivity", 4).alias("env_sensitivity"),
        F.bround(score, 2).alias("risk_score"),
    )
