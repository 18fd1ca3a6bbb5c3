"""Greedy choice of sites that together serve every item."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def greedy_cover(reach: DataFrame) -> DataFrame:
    """Each item of ``reach`` (site, item, weight) with the site that first serves it.

    The result is that of choosing one site after another, always the one
    that serves most weight not served yet, ties going to the smaller site.
    A site that beats every other site with which it shares an open item keeps
    its gain until it is chosen, so each round takes all such sites at once.
    Rounds grow with the longest run of overlapping sites of falling gain, not
    with the number of sites. Weights must be above zero. Sorted by gain, then
    by site, the chosen sites stand in the order in which they would be chosen.
    """
    chosen = []
    left = reach.select("site", "item", "weight")
    while True:
        gains = left.groupBy("site").agg(F.sum("weight").alias("gain"))
        offered = left.join(gains, "site")
        best = offered.groupBy("item").agg(F.min(F.struct((-F.col("gain")).alias("loss"), "site")).alias("best"))
        winners = left.join(best, "item").groupBy("site").agg(F.every(F.col("best.site") == F.col("site")).alias("wins"))
        marked = cut_lineage(left.join(winners, "site"))
        served = marked.where("wins").select("site", "item", "weight")
        chosen.append(served)
        if served.isEmpty():
            return reduce(DataFrame.union, chosen)
        left = marked.drop("wins").join(served.select("item"), "item", "left_anti").select("site", "item", "weight")
