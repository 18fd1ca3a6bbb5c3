"""Removal of lines that recur on many pages of one site.

A line is boilerplate on a site when it stands on more than a given share of
the site's pages, and on at least ``min_pages`` of them so that small sites
keep their texts. Lines are compared without the white space around them.

Rows with the same text are one page, however often it was captured. Near
copies of a text repeat its lines too, so only pages with content of their own
tell boilerplate: those where other lines make up more than half of the lines
or of the characters. Lines that recur in near copies alone stay.

Defined results: pages without a site or a text stay as they are; repeated
rows are cleaned alike; lines without a word are never dropped for recurring;
a text of boilerplate only becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

MAX_SHARE = 0.005
MIN_PAGES = 5


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _line_key(line: Column) -> Column:
    """Hash of a trimmed line, null for a line without a word."""
    return F.when(_bare(line) != "", F.xxhash64(_bare(line)))


def _distinct_lines(text: str) -> Column:
    """Hash and length of every different line of a text that has a word."""
    keyed = F.transform(F.split(text, "\n"), lambda line: F.struct(_line_key(line).alias("_line"), F.length(_bare(line)).alias("_size")))
    return F.array_distinct(F.filter(keyed, lambda line: line["_line"].isNotNull()))


def drop_site_boilerplate(
    df: DataFrame,
    site: str = "source",
    text: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    dropped: str = "lines_dropped",
) -> DataFrame:
    """Replace each text by its lines that are no boilerplate, and count the others.

    Only hashes of lines are counted and joined. A page is known by two hashes
    of its site and text, so rows with equal content share one answer.
    """
    given = [c for c in df.columns if c != dropped]
    page = [F.xxhash64(site, text).alias("_page"), F.xxhash64(text, site, F.lit(1)).alias("_page2")]
    pages = cut_lineage(
        df.where(F.col(site).isNotNull() & F.col(text).isNotNull())
        .select(F.col(site).alias("_site"), *page, _distinct_lines(text).alias("_lines"))
        .distinct()
    )
    totals = pages.groupBy("_site").agg(F.count("*").alias("_pages"))

    def recurring(lines: DataFrame) -> DataFrame:
        counted = lines.groupBy("_site", "_line").agg(F.count("*").alias("_on")).where(F.col("_on") >= min_pages)
        return counted.join(totals, "_site").where(F.col("_on") > max_share * F.col("_pages")).select("_site", "_line")

    length = F.aggregate("_lines", F.lit(0), lambda total, line: total + line["_size"])
    lines = pages.select("_site", "_page", "_page2", F.size("_lines").alias("_n"), length.alias("_length"), F.inline("_lines"))
    shared = cut_lineage(
        lines.join(recurring(lines), ["_site", "_line"])
        .groupBy("_site", "_page", "_page2", "_n", "_length")
        .agg(F.collect_list("_line").alias("_shared"), F.sum("_size").alias("_size"))
        .select("_site", "_page", "_page2", "_shared", F.expr("2 * size(_shared) < _n OR 2 * _size < _length").alias("_has_own"))
    )
    boilerplate = recurring(shared.where("_has_own").select("_site", F.explode("_shared").alias("_line")))
    found = (
        shared.select("_site", "_page", "_page2", F.explode("_shared").alias("_line"))
        .join(boilerplate, ["_site", "_line"])
        .groupBy("_page", "_page2")
        .agg(F.collect_set("_line").alias("_found"))
    )
    marked = df.select(*given, *page).join(found, ["_page", "_page2"], "left")
    is_kept = lambda line: F.coalesce(~F.array_contains("_found", _line_key(line)), F.lit(True))
    split = F.split(text, "\n")
    kept = F.when(F.col("_found").isNotNull(), F.filter(split, is_kept))
    cleaned = marked.withColumn("_kept", kept)
    return cleaned.select(
        *[F.when(F.col("_kept").isNull(), F.col(text)).otherwise(F.array_join("_kept", "\n")).alias(text) if c == text else F.col(c) for c in given],
        F.coalesce(F.size(split) - F.size("_kept"), F.lit(0)).alias(dropped),
    )
