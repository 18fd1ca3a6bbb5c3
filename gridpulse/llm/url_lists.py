"""Dated block lists applied to captures as of the day they were fetched.

List entries say on which day a domain was put on or taken off the list. They
become validity intervals, and each capture is judged by the entries that were
valid on its day, for its host and all domains above it.

Defined results: captures without a readable host or a day are never blocked;
of entries for one domain on one day, putting it on the list wins; entries
without a domain or day have no effect; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host name without port and trailing dot; null if there is none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def _with_parents(name: Column) -> Column:
    """A host name and the domains above it, the top-level domain included."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (domain, valid_from, valid_to) from entries (domain, entry_date, listed).

    ``valid_to`` is the first day on which the domain is off the list again,
    null while it stays on. One row per domain and day enters the window, so
    its groups are bounded by the number of days.
    """
    daily = entries.where("domain IS NOT NULL AND entry_date IS NOT NULL").groupBy(F.lower("domain").alias("domain"), "entry_date").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    by_day = Window.partitionBy("domain").orderBy("entry_date")
    changes = daily.withColumn("_before", F.lag("listed", 1, False).over(by_day)).where("listed != _before")
    ended = changes.withColumn("valid_to", F.lead("entry_date").over(by_day))
    return ended.where("listed").select("domain", F.col("entry_date").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", day: str = "fetched_on") -> DataFrame:
    """Add ``host``, ``blocked``, and the ``listed_domain`` and ``listed_since`` that block a capture.

    Where several domains above a host are listed, the longest counts. Hosts
    are looked up once per day, however many captures they have.
    """
    others = [c for c in captures.columns if c not in {"host", "blocked", "listed_domain", "listed_since"}]
    hosted = captures.select(*others, host(F.col(url)).alias("host"))
    asked = hosted.select(F.col("host").alias("_host"), F.col(day).alias("_day")).where("_host IS NOT NULL AND _day IS NOT NULL").distinct()
    names = asked.select("*", F.explode(_with_parents(F.col("_host"))).alias("domain"))
    valid = (F.col("_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    hits = names.join(validity_intervals(entries), "domain").where(valid)
    blocked = hits.groupBy("_host", "_day").agg(F.max(F.struct(F.length("domain"), "domain", "valid_from")).alias("_hit"))
    judged = hosted.join(blocked, (F.col("host") == F.col("_host")) & (F.col(day) == F.col("_day")), "left")
    return judged.select(
        *others,
        "host",
        F.col("_hit").isNotNull().alias("blocked"),
        F.col("_hit.domain").alias("listed_domain"),
        F.col("_hit.valid_from").alias("listed_since"),
    )
