"""Coordinates of ticket places looked up while tickets arrive.

Structured Streaming reads ticket files as they land. Each micro-batch looks
up the places that neither the cache nor an earlier batch has answered, and
writes its answers, misses too, to a folder of its own before the stream's
checkpoint moves on. A batch that is stopped half-way writes the same folder
again, so a restart goes on where the last whole batch ended and no place is
looked up twice after that.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions import text
from ..operators import geocode
from ..session import cut_lineage

KEY = ["region_code", "query"]
ANSWERS = "region_code string, query string, lat double, lng double, resolved boolean, batch_id long"
WANTED = "region_code string, query string, event_id long, batch_id long"


def needed_keys(tickets: DataFrame) -> DataFrame:
    """(region_code, query, key, event_id) of tickets with a place and no coordinates."""
    key = text.collapse_blanks(F.col("place_text"))
    missing = tickets.where((F.col("lat").isNull() | F.col("lng").isNull()) & F.col("place_text").isNotNull())
    return missing.select("region_code", text.region_query(F.col("region_code"), key).alias("query"), key.alias("key"), "event_id").where("query IS NOT NULL")


def cached_answers(cache: DataFrame) -> DataFrame:
    """One answer per key: the latest entry; of equally late ones a hit, then the smaller coordinates."""
    hit = F.col("resolved")
    entry = F.struct("cached_at", hit.alias("hit"), F.when(hit, -F.col("lat")).alias("south"), F.when(hit, -F.col("lng")).alias("west"))
    best = cache.groupBy("region_code", text.collapse_blanks(F.col("query")).alias("query")).agg(F.max(entry).alias("e"))
    return best.select(*KEY, (-F.col("e.south")).alias("lat"), (-F.col("e.west")).alias("lng"), F.col("e.hit").alias("resolved"))


def _written(spark: SparkSession, work_dir: str, name: str, schema: str) -> DataFrame:
    """What the batches have written so far; the folder is made here so that it can be read before the first."""
    path = os.path.join(work_dir, name)
    spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)
    return spark.read.schema(schema).parquet(path)


def start(
    spark: SparkSession,
    arrivals: str,
    schema: StructType,
    cache: DataFrame,
    gazetteer: DataFrame,
    work_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start or resume the lookup. Everything that a restart needs lies in ``work_dir``.

    ``cache`` must be the same at every start; ``save_answers`` adds to it when the work is done.
    """
    known = cut_lineage(cached_answers(cache).select(*KEY))

    def look_up(batch: DataFrame, batch_id: int) -> None:
        wanted = cut_lineage(needed_keys(batch).dropDuplicates(["event_id"]))
        earlier = _written(spark, work_dir, "answers", ANSWERS).where(F.col("batch_id") < batch_id).select(*KEY)
        new = wanted.select(*KEY, "key").distinct().join(known.union(earlier), KEY, "left_anti")
        new = cut_lineage(new)
        found = geocode.fallback_match(new, gazetteer, "key").select("region_code", "key", "lat", "lng")
        answers = new.join(found, ["region_code", "key"], "left").select(*KEY, "lat", "lng", F.col("lat").isNotNull().alias("resolved"))
        wanted.select(*KEY, "event_id").write.mode("overwrite").parquet(os.path.join(work_dir, "wanted", f"batch_id={batch_id}"))
        answers.write.mode("overwrite").parquet(os.path.join(work_dir, "answers", f"batch_id={batch_id}"))

    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(arrivals).writeStream.foreachBatch(look_up).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def answered_keys(spark: SparkSession, cache: DataFrame, work_dir: str) -> DataFrame:
    """Every key needed so far: its answer, how often it was looked up, and its number of tickets."""
    tickets = _written(spark, work_dir, "wanted", WANTED).select(*KEY, "event_id").distinct().groupBy(*KEY).agg(F.count("*").alias("tickets"))
    answers = _written(spark, work_dir, "answers", ANSWERS).groupBy(*KEY).agg(
        F.first("lat").alias("lat"), F.first("lng").alias("lng"), F.first("resolved").alias("resolved"), F.count("*").alias("lookups")
    )
    either = answers.unionByName(cached_answers(cache).withColumn("lookups", F.lit(0).cast("long")))
    return tickets.join(either, KEY).select(*KEY, "lat", "lng", "resolved", "lookups", "tickets")


def save_answers(spark: SparkSession, work_dir: str, cache_path: str, at: dt.datetime) -> None:
    """Add all new answers, hits and misses, to the lookup cache."""
    answers = _written(spark, work_dir, "answers", ANSWERS).drop("batch_id")
    geocode.append_cache(answers.withColumn("cached_at", F.lit(at).cast("timestamp_ntz")), cache_path)
