"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespanel.session import new_state_dir


def _is_done(links: DataFrame) -> bool:
    """Whether every node has one lower neighbour at most, and that one has none itself."""
    up = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = links.select(F.col("lower").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    ends = up.unionByName(down).groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return ends.where("up > 1 OR (up = 1 AND down > 0)").isEmpty()


def _pulled_together(links: DataFrame) -> DataFrame:
    """The same components with shorter ways to their smallest nodes, in no more links.

    First the higher neighbours of every node move to its lowest neighbour,
    then the lower ones do.
    """
    own = links.groupBy("node").agg(F.min("lower").alias("lowest"))
    moved = links.join(own.withColumnRenamed("node", "lower"), "lower", "left")
    moved = moved.select("node", F.coalesce("lowest", "lower").alias("lower")).distinct()
    lowest = moved.join(moved.groupBy("node").agg(F.min("lower").alias("lowest")), "node")
    pairs = F.explode(F.array(F.struct("node", "lowest"), F.struct(F.col("lower").alias("node"), "lowest"))).alias("link")
    return lowest.select(pairs).select("link.node", F.col("link.lowest").alias("lower")).where("node <> lower").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``; direction, loops and repeated
    edges do not matter. Returns ``node`` and ``component``. The number of
    steps grows with the logarithm of the longest chain.

    Every step is read back from files, whose size the planner knows. It would
    otherwise estimate each step from the one before, in numbers whose length
    doubles with every step until they fill the driver's memory.
    """
    spark = edges.sparkSession
    folder = new_state_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    given = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")).distinct(), "edges")
    links = given.where("node <> lower")
    for step in count(1):
        if _is_done(links):
            break
        links = stored(_pulled_together(links), f"step-{step}")
    nodes = given.select("node").unionByName(given.select(F.col("lower").alias("node"))).distinct()
    return nodes.join(links, "node", "left").select("node", F.coalesce("lower", "node").alias("component"))
