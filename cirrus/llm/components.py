"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.runtime import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: node, component.

    ``edges`` has two columns of node numbers; direction, loops and repeats do not matter.
    Nodes without an edge to another node are not returned. Stars are built in turn around
    the smallest neighbour of all and of the smaller neighbours, which takes a number of
    rounds that grows with the logarithm of the longest path. Every round is written to the
    shared folder, so a lost executor costs one round at most. No task holds a node's
    neighbours: they meet in aggregates and joins.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    now = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high != low").distinct()
    now.write.parquet(f"{folder}/0")
    turn, last = 0, None
    while True:
        now = spark.read.parquet(f"{folder}/{turn}")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == last:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        last, turn = state, turn + 1
        both = now.unionByName(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        hubs = both.groupBy("high").agg(F.least("high", F.min("low")).alias("hub"))
        large = both.join(hubs, "high").filter("low > high").select(F.col("low").alias("high"), F.col("hub").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("hub"))
        small = large.join(smallest, "high").select(F.col("low").alias("high"), F.col("hub").alias("low"))
        small.unionByName(smallest.withColumnRenamed("hub", "low")).filter("high != low").distinct().write.parquet(f"{folder}/{turn}")
