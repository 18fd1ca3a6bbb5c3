"""Jobs over a folder of input tables: one function per job, each taking
``(spark, tables_dir)`` and returning a DataFrame.

Every job reads the whole input tables (or data Spark derives from them).
Jobs with side effects (build, publish, export, streaming) write below the
session's ``spark.checkpoint.dir`` in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import geocode, publish as pub
from .operators.joins import broadcast_bounded
from .operators.selection import active_cells, keep_selected, selection_report, simple_active_cells
from .plans import air, backtest, build, calendar, closings, contracts, hashing, hotspots, openings, parking, place_lookup, places
from .plans import publishing, reports, risk, spatial, what_if
from .plans.prepare import COUNTED_TICKET_COLUMNS, INDEX_TICKET_COLUMNS, Prepared, prepare
from .session import cut_lineage, scratch_path
from .sources.tables import read_table, tables
from .streaming import demand as stream_demand

YEAR = 2025
# Defaults of the single-region jobs (build, gate, publish, rollback).
DEFAULT_REGION = "pangyo"
RUN_TIME = dt.datetime(2026, 5, 1, 0, 0, 0)
SOURCE_VERSION = "src-2025.5"
# Policy map thresholds: demand pressure counted as high, and idle spaces counted as ample.
POLICY_DEMAND_MIN = 0.5
POLICY_SUPPLY_MIN = 50


def _prepared(spark: SparkSession, d: str):
    """Prepared inputs with the ticket columns that the selection and the index read."""
    return prepare(tables(spark, d), ticket_columns=INDEX_TICKET_COLUMNS)


def _counted(spark: SparkSession, d: str) -> Prepared:
    """Prepared inputs with the number of tickets per cell and month instead of
    the tickets, for jobs that only count them."""
    return prepare(tables(spark, d), ticket_columns=COUNTED_TICKET_COLUMNS, counted=True)


def _prepared_narrow(spark: SparkSession, d: str):
    """Prepared inputs whose snapped tickets (the columns the selection and
    demand jobs read) are written once, for jobs that read them twice."""
    p = _prepared(spark, d)
    tickets = cut_lineage(p.tickets.select("event_id", "region_code", "grid_code", "enforced_at", "loaded_at"))
    return Prepared(tickets, p.apartments, p.stations, p.cells)


def _kept(p, min_tickets: int = 50) -> DataFrame:
    return active_cells(p.cells, p.tickets, p.apartments, p.stations, min_tickets)


# ------------------------------------------------------------------------- air
def air_time_parse(spark: SparkSession, d: str) -> DataFrame:
    """Hour labels of the air reports parsed into timestamps; hour 24 is midnight ending the day."""
    return contracts.air_time_labels(tables(spark, d).air_readings)


def station_from_file_name(spark: SparkSession, d: str) -> DataFrame:
    """Station name, station kind and year read from each report file name."""
    return air.station_from_file_name(tables(spark, d).air_readings)


def air_limited_interpolation(spark: SparkSession, d: str) -> DataFrame:
    """No2 and co gaps of at most two rows filled by linear interpolation per station."""
    return air.air_limited_interpolation(tables(spark, d).air_readings)


def air_gap_fill(spark: SparkSession, d: str) -> DataFrame:
    """Interpolation, then station, regional and overall means, with the tier that filled each row."""
    t = tables(spark, d)
    return air.air_gap_fill(t.air_readings, t.air_stations)


def air_ingest_imputation(spark: SparkSession, d: str) -> DataFrame:
    """Null no2 and co take the region-month-hour mean, then the region-month mean."""
    t = tables(spark, d)
    return air.air_ingest_imputation(t.air_readings, t.air_stations)


def air_contract_build(spark: SparkSession, d: str) -> DataFrame:
    """Per station, month and hour means of the year, gaps filled from the region."""
    t = tables(spark, d)
    return contracts.air_contract(t.air_readings, t.air_stations, YEAR)


def air_completeness_check(spark: SparkSession, d: str) -> DataFrame:
    """Hours present and missing per station and month of the air contract (missing hours allowed)."""
    t = tables(spark, d)
    return air.check_air_completeness(contracts.air_contract(t.air_readings, t.air_stations, YEAR), allow_missing=True)


def annual_air_profile(spark: SparkSession, d: str) -> DataFrame:
    """One 24-hour profile per station over the year, placed in a placeholder month."""
    t = tables(spark, d)
    return air.annual_air_profile(t.air_readings, t.air_stations)


def station_summary_stats(spark: SparkSession, d: str) -> DataFrame:
    """Minimum, mean and maximum no2 and co per station over the year."""
    return air.station_summary_stats(tables(spark, d).air_readings)


def road_side_correction_weekday(spark: SparkSession, d: str) -> DataFrame:
    """Background readings scaled to road level per region, month, weekday and hour."""
    t = tables(spark, d)
    return air.road_side_correction_weekday(t.air_readings, t.air_stations)


def road_side_correction_station(spark: SparkSession, d: str) -> DataFrame:
    """Each station's no2 and co scaled to the road reference per month and hour."""
    t = tables(spark, d)
    return air.road_side_correction_station(t.air_readings, t.air_stations)


def air_grid_env(spark: SparkSession, d: str) -> DataFrame:
    """Environmental sensitivity per active cell, month and hour from the nearest reporting station."""
    t = tables(spark, d)
    p = _prepared(spark, d)
    kept = cut_lineage(_kept(p))
    rows = risk.air_rows(contracts.air_contract(t.air_readings, t.air_stations, YEAR))
    months = rows.select("region_code", "analysis_month").distinct()
    risk.check_hours_covered(rows, months)
    return risk.grid_env(rows, kept, p.cells)


# --------------------------------------------------------------------- tickets
def enforcement_contract_build(spark: SparkSession, d: str) -> DataFrame:
    """Raw tickets cleaned into the enforcement table: parsed time, weekday, geocode status."""
    return contracts.enforcement_contract(tables(spark, d).enforcement_events)


def weekday_holiday_filter(spark: SparkSession, d: str) -> DataFrame:
    """Tickets of the year on working days (Monday to Friday, no holiday of the nation or region)."""
    t = tables(spark, d)
    return calendar.weekday_holiday_filter(contracts.tickets(t.enforcement_events), t.holidays)


def working_day_calendar(spark: SparkSession, d: str) -> DataFrame:
    """Air readings on dates that are working days in the region's tickets."""
    t = tables(spark, d)
    return calendar.working_day_readings(
        t.air_readings, t.air_stations, contracts.tickets(t.enforcement_events), t.holidays
    )


def annual_collapse_enforcement(spark: SparkSession, d: str) -> DataFrame:
    """A year of tickets moved into one placeholder month, weekday and time of day kept."""
    return calendar.annual_collapse(contracts.tickets(tables(spark, d).enforcement_events))


def collapse_distribution_check(spark: SparkSession, d: str) -> DataFrame:
    """Weekday counts before and after the collapse into one month."""
    collapsed = calendar.annual_collapse(contracts.tickets(tables(spark, d).enforcement_events))
    return calendar.collapse_distribution_check(collapsed)


def day_category_labels(spark: SparkSession, d: str) -> DataFrame:
    """Weekday name, day type and week part per ticket."""
    return calendar.day_category_labels(contracts.tickets(tables(spark, d).enforcement_events))


def ticket_sequence_ids(spark: SparkSession, d: str) -> DataFrame:
    """Gap-free ticket numbers per region in time order."""
    return calendar.ticket_sequence_ids(contracts.tickets(tables(spark, d).enforcement_events))


def enforcement_type_frequency(spark: SparkSession, d: str) -> DataFrame:
    """Ticket kinds per region with share and rank."""
    return reports.enforcement_type_frequency(contracts.tickets(tables(spark, d).enforcement_events))


def enforcement_demand_counts(spark: SparkSession, d: str) -> DataFrame:
    """Monthly distinct tickets per active cell, zero where none: the demand input of the index."""
    p = _prepared_narrow(spark, d)
    return risk.demand_counts(p, _kept(p), YEAR)


def apartment_supply_per_grid(spark: SparkSession, d: str) -> DataFrame:
    """Complexes, open complexes and idle spaces per cell."""
    return risk.supply_per_cell(_prepared(spark, d).apartments)


def apartment_contract_build(spark: SparkSession, d: str) -> DataFrame:
    """Regional apartment complexes with parking count, open flag and idle spaces."""
    return contracts.apartment_contract(tables(spark, d).apartment_complexes)


def grid_contract_build(spark: SparkSession, d: str) -> DataFrame:
    """Cells with centre, bounds, area and a per-region id."""
    return contracts.cell_contract(tables(spark, d).grid_polygons)


def grid_from_polygons(spark: SparkSession, d: str) -> DataFrame:
    """Area centroid, bounds and ring area of every cell polygon."""
    return contracts.cell_geometry(tables(spark, d).grid_polygons)


# ---------------------------------------------------------------------- places
def _places(spark: SparkSession, d: str) -> DataFrame:
    return tables(spark, d).enforcement_events.select("place_text")


def place_text_cleaning(spark: SparkSession, d: str) -> DataFrame:
    """Place texts with brackets, noise words and extra blanks removed."""
    return reports.place_text_cleaning(_places(spark, d))


def core_address_extraction(spark: SparkSession, d: str) -> DataFrame:
    """Road name and core address of each cleaned place text."""
    return reports.core_address_extraction(_places(spark, d))


def place_evidence_filter(spark: SparkSession, d: str) -> DataFrame:
    """Place texts flagged when they hold too little to look up."""
    return reports.place_evidence_filter(_places(spark, d))


def apartment_address_normalise(spark: SparkSession, d: str) -> DataFrame:
    """Apartment lot addresses cut after the lot number; road addresses trimmed."""
    return reports.apartment_address_normalise(tables(spark, d).apartment_complexes)


def ordered_fallback_geocode(spark: SparkSession, d: str) -> DataFrame:
    """Coordinates of each distinct place text from the first matching lookup variant."""
    t = tables(spark, d)
    places = t.enforcement_events.select("region_code", "place_text")
    return geocode.fallback_match(places, t.place_gazetteer, "place_text")


def place_address_split(spark: SparkSession, d: str) -> DataFrame:
    """Places of the second ticket system without prefix and tail, split into address and building."""
    return places.split_places(read_table(spark, d, "office_exports"))


def district_lookup_requests(spark: SparkSession, d: str) -> DataFrame:
    """Search texts for tickets without coordinates, the district first unless the place names it."""
    return places.lookup_requests(tables(spark, d).enforcement_events)


def five_step_place_lookup(spark: SparkSession, d: str) -> DataFrame:
    """Coordinates of the second ticket system's places, and the step that found each."""
    t = tables(spark, d)
    return place_lookup.five_steps(t.office_exports, t.place_gazetteer)


def unresolved_place_rescue(spark: SparkSession, d: str) -> DataFrame:
    """Another search for the places that the five steps leave without coordinates."""
    return place_lookup.second_attempts(five_step_place_lookup(spark, d), tables(spark, d).place_gazetteer)


def office_export_contract(spark: SparkSession, d: str) -> DataFrame:
    """The second ticket system's working-day tickets in the form of the ticket contract."""
    t = tables(spark, d)
    looked_up = cut_lineage(five_step_place_lookup(spark, d))
    rescued = place_lookup.second_attempts(looked_up, t.place_gazetteer)
    positions = looked_up.where("step IS NOT NULL").drop("step", "tickets").union(rescued.drop("attempt"))
    return place_lookup.export_contract(t.office_exports, t.holidays, positions)


def apartment_coordinate_rescue(spark: SparkSession, d: str) -> DataFrame:
    """Coordinates of every regional complex, looked up by address or name where it has none."""
    t = tables(spark, d)
    return place_lookup.complex_positions(t.apartment_complexes, t.address_register)


def geocode_tier_report(spark: SparkSession, d: str) -> DataFrame:
    """Places and tickets resolved at each lookup tier per region."""
    t = tables(spark, d)
    tk = contracts.tickets(t.enforcement_events).filter(F.col("raw_place_text").isNotNull())
    # One row per place, with its tickets counted, before anything is joined.
    per_place = cut_lineage(
        tk.groupBy("region_code", F.col("raw_place_text").alias("place_text")).agg(F.count(F.lit(1)).alias("_tickets"))
    )
    matched = geocode.fallback_match(per_place.select("region_code", "place_text"), t.place_gazetteer, "place_text")
    j = per_place.join(matched, ["region_code", "place_text"], "left").withColumn("tier", F.coalesce("tier", F.lit(0)))
    per = j.groupBy("region_code", "tier").agg(F.count(F.lit(1)).alias("places"), F.sum("_tickets").alias("tickets"))
    totals = per_place.groupBy("region_code").agg(F.sum("_tickets").alias("_all"))
    return per.join(broadcast_bounded(totals), "region_code").select(
        "region_code",
        F.col("tier").cast("int"),
        "places",
        "tickets",
        F.bround(100.0 * F.col("tickets") / F.col("_all"), 1).alias("share_pct"),
    )


def geocode_missing_coordinates(spark: SparkSession, d: str) -> DataFrame:
    """Missing ticket and apartment coordinates filled from the cache, then the lookup."""
    t = tables(spark, d)
    tk, ap, resolved = build.fill_coordinates(t, contracts.tickets(t.enforcement_events), contracts.apartments(t.apartment_complexes))
    # The input cache is left as it is; new results go to a cache of this run.
    geocode.append_cache(geocode.new_cache_entries(resolved, RUN_TIME), scratch_path(spark, "geocode_cache"))
    return tk.select(
        F.lit("enforcement").alias("source"), F.col("event_id").cast("string").alias("id"), "region_code", "lat", "lng", "filled_by"
    ).unionByName(ap.select(F.lit("apartment").alias("source"), F.col("kapt_code").alias("id"), "region_code", "lat", "lng", "filled_by"))


def _ticket_keys(t) -> DataFrame:
    tk = contracts.tickets(t.enforcement_events)
    return tk.filter((F.col("lat").isNull() | F.col("lng").isNull()) & F.col("raw_place_text").isNotNull()).select(
        "region_code", geocode.text.collapse_blanks(F.col("raw_place_text")).alias("key")
    )


def geocode_cache_update(spark: SparkSession, d: str) -> DataFrame:
    """The regional lookup cache after resolving every uncached ticket place."""
    t = tables(spark, d)
    resolved = geocode.resolve_keys(_ticket_keys(t), t.geocode_cache, t.place_gazetteer)
    new = geocode.new_cache_entries(resolved, RUN_TIME)
    return geocode.latest_cache(t.geocode_cache).unionByName(new.select(*geocode.latest_cache(t.geocode_cache).columns)).select(
        "region_code", "query", "lat", "lng", "resolved", "cached_at"
    )


def geocode_remaining_keys(spark: SparkSession, d: str) -> DataFrame:
    """Lookup keys of tickets lacking coordinates that the cache does not hold yet."""
    t = tables(spark, d)
    keys = _ticket_keys(t).select(
        "region_code", geocode.text.region_query(F.col("region_code"), F.col("key")).alias("query")
    ).filter(F.col("query").isNotNull()).distinct()
    return geocode.remaining_keys(keys, t.geocode_cache)


def geocode_status_label(spark: SparkSession, d: str) -> DataFrame:
    """Geocoded or not per ticket by a coordinate validity box."""
    tk = contracts.tickets(tables(spark, d).enforcement_events)
    ok = F.coalesce(F.col("lat").between(37.0, 38.0) & F.col("lng").between(127.0, 128.0), F.lit(False))
    return tk.select(
        "event_id", "region_code", F.when(ok, F.lit(contracts.SUCCESS)).otherwise(F.lit(contracts.FAILURE)).alias("geocode_status")
    )


# --------------------------------------------------------------------- spatial
def snap_to_grid(spark: SparkSession, d: str) -> DataFrame:
    """Tickets and apartments snapped to the nearest cell centre of their region within 0.03 degrees."""
    t = tables(spark, d)
    return spatial.snap_to_grid(
        contracts.tickets(t.enforcement_events),
        contracts.apartments(t.apartment_complexes),
        contracts.cell_centres(t.grid_polygons),
    )


def snap_distance_summary(spark: SparkSession, d: str) -> DataFrame:
    """How far accepted snaps lie from their cell centres, per region and source."""
    return spatial.snap_distance_summary(snap_to_grid(spark, d))


def nearest_grid_unbounded(spark: SparkSession, d: str) -> DataFrame:
    """Nearest cell of the region for every apartment with coordinates."""
    t = tables(spark, d)
    return spatial.nearest_cell_unbounded(t.apartment_complexes, contracts.cell_centres(t.grid_polygons))


def nearest_grid_checked(spark: SparkSession, d: str) -> DataFrame:
    """Nearest cells of apartments; fails when one lies beyond the reject distance."""
    t = tables(spark, d)
    return spatial.nearest_cell_checked(t.apartment_complexes, contracts.cell_centres(t.grid_polygons))


def nearest_station_overall(spark: SparkSession, d: str) -> DataFrame:
    """Nearest air station of the region for every cell."""
    t = tables(spark, d)
    return spatial.nearest_station_overall(t.air_stations, contracts.cell_centres(t.grid_polygons))


def nearest_station_per_hour(spark: SparkSession, d: str) -> DataFrame:
    """Nearest station reporting in each month and hour, for every cell."""
    t = tables(spark, d)
    a = contracts.air_contract(t.air_readings, t.air_stations, YEAR)
    reporting = a.select("region_code", "station_code", "lat", "lng", "analysis_month", "hour_of_day")
    return spatial.nearest_station_per_hour(reporting, contracts.cell_centres(t.grid_polygons))


def region_bbox_filter(spark: SparkSession, d: str) -> DataFrame:
    """Tickets inside their region's lattice bounds."""
    t = tables(spark, d)
    boxes = spatial.lattice_boxes(contracts.cell_geometry(t.grid_polygons))
    return spatial.region_bbox_filter(contracts.tickets(t.enforcement_events), boxes)


def outside_bbox_flags(spark: SparkSession, d: str) -> DataFrame:
    """Apartments outside the box of their region's cell centres."""
    t = tables(spark, d)
    boxes = spatial.lattice_boxes(contracts.cell_centres(t.grid_polygons), use_centres=True)
    return spatial.outside_bbox_flags(t.apartment_complexes, boxes)


# ------------------------------------------------------------------- selection
def active_grid_selection(spark: SparkSession, d: str) -> DataFrame:
    """Cells to score: cells with apartments or a station, plus busy ticket-only cells."""
    return _kept(_prepared(spark, d))


def grid_selection_report(spark: SparkSession, d: str) -> DataFrame:
    """Cells before and after selection, tickets retained and apartment cell share."""
    p = _prepared(spark, d)
    kept = cut_lineage(_kept(p))
    return selection_report(p.cells, kept, p.tickets, p.apartments)


def apply_grid_selection(spark: SparkSession, d: str) -> DataFrame:
    """Tickets, apartments and stations pruned to the selected cells."""
    p = _prepared_narrow(spark, d)
    kept = cut_lineage(_kept(p))
    parts = [
        keep_selected(p.tickets, kept).select(F.lit("enforcement").alias("source"), F.col("event_id").cast("string").alias("id"), "region_code", "grid_code"),
        keep_selected(p.apartments, kept).select(F.lit("apartment").alias("source"), F.col("kapt_code").alias("id"), "region_code", "grid_code"),
        keep_selected(p.stations, kept).select(F.lit("station").alias("source"), F.col("station_code").cast("string").alias("id"), "region_code", "grid_code"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def simple_active_grids(spark: SparkSession, d: str) -> DataFrame:
    """Older cell rule: cells holding a ticket or an apartment."""
    p = _prepared(spark, d)
    return simple_active_cells(p.cells, p.tickets, p.apartments, p.stations)


def match_rate_report(spark: SparkSession, d: str) -> DataFrame:
    """Share of tickets and apartments with a cell per region, against the gates."""
    p = _prepared(spark, d)
    return reports.match_rate_report(p.tickets, p.apartments)


def referential_grid_guard(spark: SparkSession, d: str) -> DataFrame:
    """Ticket cell codes unknown in their region's cell table."""
    t = tables(spark, d)
    return reports.referential_violations(contracts.tickets(t.enforcement_events), t.grid_polygons)


def region_guard(spark: SparkSession, d: str) -> DataFrame:
    """Per input table, rows that do not belong to the expected region."""
    t = tables(spark, d)
    return reports.region_guard(
        DEFAULT_REGION,
        {
            "enforcement_events": t.enforcement_events,
            "apartment_complexes": t.apartment_complexes,
            "air_stations": t.air_stations,
            "grid_polygons": t.grid_polygons,
        },
    )


def missing_value_counts(spark: SparkSession, d: str) -> DataFrame:
    """Null count per column of the raw source tables."""
    t = tables(spark, d)
    return reports.missing_value_counts(
        {
            "enforcement_events": t.enforcement_events,
            "apartment_complexes": t.apartment_complexes,
            "air_readings": t.air_readings,
            "air_stations": t.air_stations,
        }
    )


def duplicate_key_check(spark: SparkSession, d: str) -> DataFrame:
    """Repeated natural keys per raw table: harmless copies against conflicting rows."""
    t = tables(spark, d)
    return reports.duplicate_key_check(
        {
            "enforcement_events": (t.enforcement_events, ["event_id"]),
            "apartment_complexes": (t.apartment_complexes, ["kapt_code"]),
            "grid_polygons": (t.grid_polygons, ["region_code", "grid_code"]),
            "air_readings": (t.air_readings, ["station_code", "measured_text"]),
            "geocode_cache": (t.geocode_cache, ["region_code", "query"]),
        }
    )


# ------------------------------------------------------------------------ risk
def regional_risk_index(spark: SparkSession, d: str) -> DataFrame:
    """The 24-hour risk index per region, month, active cell and hour; fails
    when a ticket names a cell that its region does not have."""
    t = tables(spark, d)
    reports.raise_on_violations(reports.referential_violations(t.enforcement_events, t.grid_polygons))
    return risk.regional_risk_from_tables(_counted(spark, d), t, YEAR)


def log_demand_risk_index(spark: SparkSession, d: str) -> DataFrame:
    """The older risk model: log demand, demand-scaled traffic, fixed-ceiling air score."""
    t = tables(spark, d)
    return risk.log_demand_risk(_prepared(spark, d), t.air_readings, t.air_stations, YEAR)


def risk_hotspots(spark: SparkSession, d: str) -> DataFrame:
    """The ten cells with the highest mean score per region and month, with the component behind each."""
    return hotspots.risk_hotspots(regional_risk_index(spark, d))


def station_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Reporting stations per region, month and hour, and the farthest way from a scored cell to one."""
    t = tables(spark, d)
    p = _prepared_narrow(spark, d)
    air_rows = cut_lineage(contracts.air_contract(t.air_readings, t.air_stations, YEAR))
    return hotspots.station_coverage(air_rows, p.centres.join(_kept(p), ["region_code", "grid_code"], "left_semi"))


def _index_inputs(spark: SparkSession, d: str, prepared=_prepared_narrow) -> tuple[Prepared, DataFrame]:
    """Snapped inputs and the air contract, written once for jobs that score them several times."""
    t = tables(spark, d)
    reports.raise_on_violations(reports.referential_violations(t.enforcement_events, t.grid_polygons))
    return prepared(spark, d), cut_lineage(contracts.air_contract(t.air_readings, t.air_stations, YEAR))


def cell_threshold_study(spark: SparkSession, d: str) -> DataFrame:
    """What a minimum of 1 or 50 tickets per scored cell means for each region."""
    return what_if.threshold_study(*_index_inputs(spark, d, _counted))


def late_ticket_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Published risk rows to replace because tickets arrived after the run was built."""
    return what_if.late_ticket_changes(*_index_inputs(spark, d))


def idle_parking_match(spark: SparkSession, d: str) -> DataFrame:
    """Complexes with idle spaces within walking distance of cells with many tickets."""
    return parking.idle_parking(_prepared_narrow(spark, d))


def demand_areas(spark: SparkSession, d: str) -> DataFrame:
    """Areas of neighbouring cells with many tickets, Red for new parking and Green for shared spaces."""
    return parking.demand_areas(_prepared_narrow(spark, d))


def public_parking_sites(spark: SparkSession, d: str) -> DataFrame:
    """Cells for new public car parks, ranked by the tickets that no other parking serves."""
    return parking.public_sites(_prepared_narrow(spark, d))


def comparable_opening_curves(spark: SparkSession, d: str) -> DataFrame:
    """How far each further cell that opens its apartment parking lowers a region's mean risk."""
    return openings.opening_curves(_prepared_narrow(spark, d))


def _air_contract(spark: SparkSession, d: str) -> DataFrame:
    t = tables(spark, d)
    return cut_lineage(contracts.air_contract(t.air_readings, t.air_stations, YEAR))


def index_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Whether the index and its components foretell in which cells the next
    month's tickets fall; regions without a full index are left out."""
    air_contract = _air_contract(spark, d)
    p = risk.scorable(_prepared_narrow(spark, d), air_contract, YEAR)
    kept = cut_lineage(_kept(p))
    return backtest.index_backtest(risk.regional_risk(p, air_contract, kept, YEAR), risk.demand_counts(p, kept, YEAR))


def monthly_closing_revisions(spark: SparkSession, d: str) -> DataFrame:
    """The index published at every month's end, and how much late tickets revise earlier months."""
    return closings.publish_closings(_prepared_narrow(spark, d), _air_contract(spark, d), scratch_path(spark, "closings"))


def policy_zones(spark: SparkSession, d: str) -> DataFrame:
    """Red and Green policy cells from demand pressure and idle supply."""
    t = tables(spark, d)
    p = _counted(spark, d)
    idx = risk.regional_risk_from_tables(p, t, YEAR)
    cells = idx.select("region_code", "analysis_month", "grid_code", "demand_pressure").distinct()
    supply = risk.supply_per_cell(p.apartments).select("region_code", "grid_code", "open_count")
    j = cells.join(supply, ["region_code", "grid_code"], "left")
    oc = F.coalesce(F.col("open_count"), F.lit(0)).cast("long")
    high = F.col("demand_pressure") >= POLICY_DEMAND_MIN
    zone = F.when(high & (oc == 0), F.lit("Red")).when(high & (oc >= POLICY_SUPPLY_MIN), F.lit("Green"))
    return j.select("region_code", "analysis_month", "grid_code", "demand_pressure", oc.alias("open_count"), zone.alias("zone"))


def stable_region_hash(spark: SparkSession, d: str) -> DataFrame:
    """Content digest of each region's risk rows, independent of other regions and row order."""
    return hashing.region_digests(regional_risk_index(spark, d).withColumn("pipeline_run_id", F.lit("fixed-run")))


def risk_csv_export(spark: SparkSession, d: str) -> DataFrame:
    """Risk rows exported as text with twelve decimals; an existing export is never overwritten."""
    from .plans.export import export_risk_csv
    from .plans.risk import RISK_COLUMNS

    out = scratch_path(spark, "risk_csv")
    export_risk_csv(regional_risk_index(spark, d), out)
    schema = ", ".join(f"{c} string" for c in RISK_COLUMNS)
    return spark.read.option("header", True).schema(schema).csv(out).na.fill("")


def risk_fact_reconciled_insert(spark: SparkSession, d: str) -> DataFrame:
    """Risk rows keyed by the cell id; fails unless every row found its cell."""
    t = tables(spark, d)
    return pub.reconciled_risk_facts(regional_risk_index(spark, d), contracts.cell_contract(t.grid_polygons))


def source_fact_insert(spark: SparkSession, d: str) -> DataFrame:
    """Ticket facts keyed by the cell id and tagged with the run id."""
    t = tables(spark, d)
    p = prepare(t)
    rows = p.tickets.select(*contracts.ENFORCEMENT_COLUMNS)
    facts = pub.facts_with_cell_ids(rows, contracts.cell_contract(t.grid_polygons))
    return pub.nan_to_null(facts).select(
        F.lit(pub.run_id(DEFAULT_REGION, YEAR, SOURCE_VERSION, RUN_TIME)).alias("pipeline_run_id"),
        "region_code", "event_id", "grid_id", "place_text", "lat", "lng", "enforced_at", "day_of_week", "geocode_status",
    )


# --------------------------------------------------------------------- publish
def active_version_read(spark: SparkSession, d: str) -> DataFrame:
    """Published runs of each region and year, read through the active pointer."""
    t = tables(spark, d)
    return pub.active_runs(t.active_versions, t.pipeline_runs).select(
        "region_code", "analysis_year", "active_run_id", "previous_run_id", "activated_at", "status", "input_version", "risk_rows"
    )


def previous_run_rows(spark: SparkSession, d: str) -> DataFrame:
    """Table row counts recorded for the active run of each region and year."""
    t = tables(spark, d)
    return pub.previous_run_rows(t.active_versions, t.pipeline_runs)


def current_table_rows(spark: SparkSession, d: str, year: int = YEAR) -> DataFrame:
    """Row counts per region and table of the inputs of a build of ``year``."""
    t = tables(spark, d)
    # Counts do not depend on the cells rows snap to, so nothing is snapped.
    parts = {
        "grids": t.grid_polygons.select("region_code", "grid_code").distinct(),
        "apartments": contracts.apartments(t.apartment_complexes),
        "enforcement": contracts.tickets(t.enforcement_events).filter(F.year("enforced_at") == year),
        "air_quality": contracts.air_contract(t.air_readings, t.air_stations, year),
    }
    out = None
    for name, df in parts.items():
        c = df.groupBy("region_code").agg(F.count(F.lit(1)).alias("current")).select(
            "region_code", F.lit(year).alias("analysis_year"), F.lit(name).alias("table_name"), "current"
        )
        out = c if out is None else out.unionByName(c)
    return out


def row_count_delta(spark: SparkSession, d: str) -> DataFrame:
    """Relative change of input row counts against the active run's recorded counts."""
    t = tables(spark, d)
    return pub.row_count_delta(current_table_rows(spark, d), t.active_versions, t.pipeline_runs)


def rollback_active_run(spark: SparkSession, d: str) -> DataFrame:
    """Pointer table after rolling the default region and year back to its previous run."""
    t = tables(spark, d)
    path = scratch_path(spark, "published")
    pub.init_state(path, t.pipeline_runs, t.active_versions)
    pub.rollback(path, spark, DEFAULT_REGION, YEAR, RUN_TIME)
    return pub.State(spark, path).table("pointers")


def publish_rollback_cycle(spark: SparkSession, d: str) -> DataFrame:
    """Cells and facts after publishing, rolling back and publishing again for all regions."""
    return publishing.publish_rollback_cycle(spark, tables(spark, d), scratch_path(spark, "published"), YEAR, RUN_TIME)


def quality_gate(spark: SparkSession, d: str) -> DataFrame:
    """The eleven quality rules of a regional build, every failure collected."""
    return build.gate_rules(spark, tables(spark, d), DEFAULT_REGION, YEAR)


def risk_build_run(spark: SparkSession, d: str, allow_row_delta: bool = False, allow_missing_hours: bool = False) -> DataFrame:
    """Build, gate and write a run of the default region.

    ``allow_row_delta`` turns the row-count rule into a warning, for a
    deliberate re-selection; every other gate rule always rejects the run.
    ``allow_missing_hours`` accepts stations that lack hours of the day.
    """
    rows, _ = build.build_run(
        spark,
        tables(spark, d),
        DEFAULT_REGION,
        YEAR,
        SOURCE_VERSION,
        scratch_path(spark, "runs"),
        RUN_TIME,
        allow_row_delta=allow_row_delta,
        allow_missing_hours=allow_missing_hours,
        cache_path=scratch_path(spark, "geocode_cache"),
    )
    return rows


# ------------------------------------------------------------------- streaming
def enforcement_stream_demand(spark: SparkSession, d: str) -> DataFrame:
    """Monthly ticket counts per cell kept current by a stream over arriving ticket files."""
    t = tables(spark, d)
    work = scratch_path(spark, "stream_demand")
    centres = contracts.cell_centres(t.grid_polygons)
    q = stream_demand.start(
        spark,
        os.path.join(d, "enforcement_events*.parquet"),
        t.enforcement_events.schema,
        centres,
        os.path.join(work, "checkpoint"),
        os.path.join(work, "counts"),
    )
    q.awaitTermination()
    return stream_demand.current_counts(spark, os.path.join(work, "counts"))
