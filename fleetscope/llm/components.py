"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import scratch_path


def connected(links: DataFrame) -> DataFrame:
    """From links (``a``, ``b``) to rows (``node``, ``root``): the smallest node reachable, for every node but the roots.

    Each pass hangs the larger neighbours of every node, then the node itself and its smaller ones, below the smallest
    neighbour.  The passes grow with the logarithm of the longest path; each is written to the shared folder.
    """
    edges = _tidy(links.select(F.col("a").alias("node"), F.col("b").alias("root")))
    edges, before = _stored(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = _tidy(both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root")))
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e")).select("e.*")
        edges = _stored(_tidy(small))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges
        before = state


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).where(
        "node <> root").distinct()


def _stored(edges: DataFrame) -> DataFrame:
    """``edges`` as a table in the shared folder.  Unlike a checkpoint it carries no constraints, which unions of several passes
    can trip the optimizer over."""
    spark = edges.sparkSession
    path = scratch_path(spark, "links")
    edges.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)
