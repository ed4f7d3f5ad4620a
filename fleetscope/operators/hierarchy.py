"""Totals beneath every node of a hierarchy in which each node names its parent, and all ways in one with many parents.

Totals make no (ancestor, descendant) pairs: a node's totals at level L + 2^j are the level-L totals of the nodes
2^j steps beneath it, so the rounds grow with the logarithm of the depth and the rows with the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import stage


def _moved_on(steps: DataFrame, by: DataFrame) -> DataFrame:
    """Follow ``by`` from where each of ``steps`` (``node``, ``up``) ends."""
    return steps.join(by.select(F.col("node").alias("up"), F.col("up").alias("_next")), "up").select("node", F.col("_next").alias("up"))


def nodes_on_circles(steps: DataFrame) -> DataFrame:
    """The nodes (``node``) that reach themselves over ``steps`` (``node``, ``up``).

    The nodes that are 1, 2, 4, ... steps above another one grow fewer until only those of circles are left.
    """
    before = None
    while True:
        reached = stage(steps.select(F.col("up").alias("node")).distinct().join(steps, "node"))
        count = reached.count()
        if count == before or not count:
            return reached.select("node")
        steps, before = stage(_moved_on(reached, reached)), count


def _around_circles(steps: DataFrame) -> DataFrame:
    """Rows (``node``, ``up``, ``away``): every other node of a node's circle and the steps to it."""
    pairs = stage(steps.select("node", F.col("node").alias("up"), F.lit(0).alias("away")))
    count, length = pairs.count(), 1
    while count:
        further = pairs.join(steps.select(F.col("node").alias("up"), F.col("up").alias("_next")), "up").select(
            "node", F.col("_next").alias("up"), (F.col("away") + length).alias("away"))
        pairs = stage(pairs.unionByName(further).groupBy("node", "up").agg(F.min("away").alias("away")))
        before, count = count, pairs.count()
        if count == before:
            break
        steps, length = stage(_moved_on(steps, steps)), 2 * length
    return pairs.where("away > 0")


def totals_beneath(nodes: DataFrame) -> DataFrame:
    """From ``nodes`` (``node``, ``parent``, ``amount``) to rows (``node``, ``level``, ``members``, ``amount``).

    ``level`` counts the steps from a member up to the node, by the shortest way.  A parent without a row of its own
    gets totals too.  In a circle every node has the others beneath it, and none is beneath itself.
    """
    steps = stage(nodes.where("node IS NOT NULL AND parent IS NOT NULL").select("node", F.col("parent").alias("up")))
    circles = stage(nodes_on_circles(steps))
    # Circles are cut, so that trees are left; what hangs below a circle's nodes is then handed around it.
    up = stage(steps.join(circles, "node", "left_anti"))
    kind = nodes.schema["amount"].dataType
    totals = stage(nodes.where("node IS NOT NULL").select("node", F.lit(0).alias("level"), F.lit(1).cast("long").alias("members"), "amount"))
    length = 1
    while not up.isEmpty():
        higher = totals.join(up, "node").groupBy(F.col("up").alias("node"), (F.col("level") + length).alias("level")).agg(
            F.sum("members").alias("members"), F.sum("amount").cast(kind).alias("amount"))
        totals = stage(totals.unionByName(higher))
        up, length = stage(_moved_on(up, up)), 2 * length
    around = _around_circles(steps.join(circles, "node"))
    handed = totals.join(around, "node").select(F.col("up").alias("node"), (F.col("level") + F.col("away")).alias("level"), "members", "amount")
    return totals.where("level > 0").unionByName(handed).groupBy("node", "level").agg(
        F.sum("members").alias("members"), F.sum("amount").cast(kind).alias("amount"))


def reachable(steps: DataFrame) -> DataFrame:
    """From steps (``node``, ``up``) to every pair of nodes joined by a way (``node``, ``up``, ``level``), with the fewest steps.

    A node may have any number of steps up, and steps may form circles; a node on one reaches itself.  Pairs at most L steps
    apart are known after each pass.  Those exactly L apart are led on by all known ways, which doubles L.
    """
    key = steps.where("node IS NOT NULL AND up IS NOT NULL").select("node", "up").distinct()
    pairs, length = stage(key.withColumn("level", F.lit(1))), 1
    while not (ends := pairs.where(F.col("level") == length)).isEmpty():
        onward = pairs.select(F.col("node").alias("up"), F.col("up").alias("_next"), F.col("level").alias("_more"))
        further = ends.join(onward, "up").select("node", F.col("_next").alias("up"), (F.col("level") + F.col("_more")).alias("level"))
        pairs = stage(pairs.unionByName(further).groupBy("node", "up").agg(F.min("level").alias("level")))
        length *= 2
    return pairs
