"""Connected components of graphs that only a cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.shared import saved


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node it is connected with.
    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Each
    step is an aggregate and a join, so a node with very many neighbours is
    reduced before the shuffle and its join rows can be split. Rows with a NULL
    end and loops add no link. Without edges the result is empty.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = None
    while (now := _checksum(links)) != before:
        before = now
        around = links.union(links.select("v", "u"))
        lowest = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = around.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(lowest, "u").where("v <> m").select("v", "m").union(lowest)
        links = saved(down.toDF("u", "v").distinct(), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
