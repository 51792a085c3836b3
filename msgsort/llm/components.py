"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsort.session import work_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` holds undirected links between long ids in columns ``a`` and
    ``b``; self links and repeats are ignored.  Returns ``node, root`` for
    nodes with at least one link to another node (roots included).

    Every pass first points the larger neighbours of each node at its smallest
    neighbour, then the smaller ones, until all members point at their root.
    Passes use joins and partially aggregated minima only, so a component that
    holds a third of all nodes stays spread over the cluster.
    """
    work_dir(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = (both.where("v > u").join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint())
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(low, "u")
                 .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
                 .select("e.u", F.col("e.m").alias("v")).where("u > v").distinct().checkpoint())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
