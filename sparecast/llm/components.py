"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.sources.storage import work_root


def _pointed(links: DataFrame, wider: bool) -> DataFrame:
    """Every node hands its smallest neighbour (or itself) to its larger neighbours (``wider``), or
    else to itself and its smaller ones."""
    if wider:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("of", "m").alias("m"))
    if wider:
        out = links.join(least, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = (links.join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b"))
               .unionByName(least.select(F.col("of").alias("a"), F.col("m").alias("b"))))
    return out.where("a <> b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has a single link, and none to a node that has a link itself."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out")), F.struct(F.col("b").alias("node"), F.lit(0).alias("out"))))
    nodes = links.select(ends.alias("e")).groupBy("e.node").agg(F.sum("e.out").alias("out"), F.min("e.out").alias("least"))
    return nodes.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("least") == 0))).agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id that it is linked with over any number of steps, for
    every id in the columns ``a`` and ``b`` of ``links``, but for those smallest ids themselves.

    Links are replaced by links to ever smaller neighbours until each component is a star round its
    smallest id, in a number of passes that grows with the logarithm of the longest chain. Rows
    with a null and links of an id with itself count for nothing.
    """
    work_root(links.sparkSession)
    now = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .where("a <> b").distinct().checkpoint())
    while not _are_stars(now):
        now = _pointed(_pointed(now, wider=True), wider=False).checkpoint()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
