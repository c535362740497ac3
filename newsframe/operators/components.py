"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.operators.layout import tasks_for
from newsframe.session import cut_lineage


def _star(links: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Link each node's larger (or its other) neighbours to the smallest node next to it."""
    both = links.union(links.select("b", "a")).toDF("a", "b").coalesce(tasks)
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = both.join(least, "a").coalesce(tasks)
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    below = joined.where("b < a AND b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return below.union(least.where("a != least")).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a`` and ``b``).

    Alternating large and small stars shorten all paths at once, so rounds grow with the
    logarithm of the longest path; links stay in the cluster. Lineage is cut after each star: one
    inside the other would be planned once for every time that its links are read.
    """
    # Written down first: a round reads its links several times.
    links = cut_lineage(links.toDF("a", "b").where("a != b").distinct())
    state, rows = None, links.count()
    links = links.coalesce(tasks_for(rows))
    while True:
        for larger in (True, False):
            links = cut_lineage(_star(links, larger, tasks_for(rows)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
        state = now
