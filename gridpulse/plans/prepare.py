"""Prepared inputs: contract tables with their cells, built once per job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators.selection import count_tickets
from ..session import cut_lineage
from ..sources.tables import Tables
from . import contracts, spatial


#: Ticket columns that the cell selection and the index read.
INDEX_TICKET_COLUMNS = ("event_id", "region_code", "enforced_at", "lat", "lng", "grid_code", "loaded_at")

#: Those of jobs that only count tickets.
COUNTED_TICKET_COLUMNS = ("region_code", "enforced_at", "lat", "lng", "grid_code")


@dataclass(frozen=True)
class Prepared:
    """Cleaned inputs of all regions with the cell each row snaps to.

    tickets: enforcement contract columns + enforcement_type, loaded_at,
             grid_code (given or snapped), distance (of rows outside every cell);
             or their numbers, see ``count_tickets``
    apartments: apartment contract columns + grid_code, distance
    stations: air_stations columns + grid_code, distance
    cells: cell geometry (region_code, grid_code, centre, bounds, area)
    """

    tickets: DataFrame
    apartments: DataFrame
    stations: DataFrame
    cells: DataFrame

    @property
    def centres(self) -> DataFrame:
        return self.cells.select("region_code", "grid_code", "center_lat", "center_lng")


def prepare(
    t: Tables,
    tickets: DataFrame | None = None,
    apartments: DataFrame | None = None,
    ticket_columns: Sequence[str] | None = None,
    counted: bool = False,
) -> Prepared:
    """Snap tickets, apartments and stations to cells in one search.

    ``tickets`` / ``apartments`` may be given already cleaned (for example with
    coordinates filled by the geocoder); by default they come from the tables.
    ``ticket_columns``: those to keep (default all). The others are then neither
    parsed nor written.
    ``counted``: keep only how many tickets a cell has in each month. They are
    counted where they are read, so no row of a single ticket is written.
    """
    cells = cut_lineage(contracts.cell_geometry(t.grid_polygons))
    tk = contracts.parsed_tickets(contracts.one_row_per_ticket(t.enforcement_events)) if tickets is None else tickets
    if ticket_columns is not None:
        tk = tk.select(*ticket_columns)
    ap = contracts.apartments(t.apartment_complexes) if apartments is None else apartments
    st = t.air_stations.withColumn("grid_code", spatial.F.lit(None).cast("string"))
    centres = cells.select("region_code", "grid_code", "center_lat", "center_lng")
    if "grid_code" not in ap.columns:
        ap = ap.withColumn("grid_code", spatial.F.lit(None).cast("string"))
    # Read three times: for the search, the rows it settles, and the rest.
    placed = spatial.with_own_cells(tk, centres)
    tk_s, ap_s, st_s = spatial.snap_frames(centres, cut_lineage(count_tickets(placed, ("lat", "lng")) if counted else placed), cut_lineage(ap), st)
    return Prepared(tk_s, ap_s, st_s, cells)
