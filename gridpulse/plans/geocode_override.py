"""Hand-made place coordinates applied to tickets still lacking them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text


def apply_overrides(tickets: DataFrame, overrides: DataFrame) -> DataFrame:
    """``overrides``: region_code, place_text, lat, lng, entry_order. Entries
    with a null coordinate are ignored; for a repeated place the entry with
    the largest entry_order (given last) wins. Places compare after trimming
    and collapsing blanks. Only tickets with lat or lng null are changed."""
    o = (
        overrides.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .withColumn("place_text", text.collapse_blanks(F.col("place_text")))
        .groupBy("region_code", "place_text")
        .agg(F.max_by(F.struct("lat", "lng"), F.col("entry_order")).alias("_o"))
    )
    key = text.collapse_blanks(F.col("raw_place_text"))
    need = F.col("lat").isNull() | F.col("lng").isNull()
    t = tickets.withColumn("_key", F.when(need, key))
    j = t.where(F.col("_key").isNotNull()).join(o.withColumnRenamed("place_text", "_key"), ["region_code", "_key"], "left")
    hit = F.col("_o").isNotNull()
    untouched = t.where(F.col("_key").isNull()).select("event_id", "lat", "lng", F.lit(False).alias("overridden"))
    return untouched.union(j.select(
        "event_id",
        F.when(hit, F.col("_o.lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(hit, F.col("_o.lng")).otherwise(F.col("lng")).alias("lng"),
        hit.alias("overridden"),
    ))
