"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_analytics.sources.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node that is larger: columns ``node``, ``component``.

    ``links`` has two columns of node ids (long).  Alternates two steps until nothing changes: every
    node hands its larger neighbours, then its smaller ones, to the smallest node it knows of.  The
    number of rounds grows with the logarithm of the longest chain.  Each round is checkpointed in
    the shared folder; no link reaches the Spark driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = smaller.union(lowest).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
