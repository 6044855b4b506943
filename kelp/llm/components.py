"""Connected components of a graph held in a table, and groups cut into tiles."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back. Later steps then
    start from files that outlive any executor. Spark deletes the shuffle files of
    finished steps when the driver collects its garbage, so this asks it to."""
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/data"
    df.write.parquet(path)
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: bigint); a component
    is named by its smallest node.

    Alternates the large-star and small-star steps: each node's neighbours are
    joined to the smallest of them, until only stars are left. That takes about
    log(n) rounds. The minimum per node is combined before the shuffle, and the
    joins can be split where a node has very many neighbours.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _all_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _all_stars(links: DataFrame) -> bool:
    """Whether each node either has one link to a smaller node, or only links from larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or (up = 1 and down = 1)").isEmpty()


def tiled(rows: DataFrame, group: str, row: str, size: int) -> DataFrame:
    """Cut large groups so that all pairs of a group meet, but never in one task.

    Groups of one row go, as they have no pairs. A group of more than ``size``
    rows is dealt into tiles by the hash of column ``row``, and every two tiles
    of it form a block. Adds ``block`` (bigint), and ``side``: null if all pairs
    of the block count, else 0 or 1, and only pairs between the sides do.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    n = F.ceil(F.col("_n") / size).cast("int")
    tile = F.pmod(F.xxhash64(row), n).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    low, high = F.least("_tile", "_other"), F.greatest("_tile", "_other")
    return (rows.join(sizes, group).withColumn("_tiles", n).withColumn("_tile", tile)
            .withColumn("_other", other)
            .withColumn("block", F.xxhash64(group, low, high))
            .withColumn("side", F.when(low != high, (F.col("_tile") == high).cast("int")))
            .drop("_n", "_tiles", "_tile", "_other"))
