"""Counters of parallel sessions, added up for the coordinators they work for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION = ["dbid", "inst_id", "session_id", "session_serial"]


def coordinator_totals(counters: DataFrame, renamed: Mapping[str, str] = {}) -> DataFrame:
    """Change of every counter between consecutive snapshots of a database, summed over each coordinator and its workers.

    Only sessions in both snapshots count.  A worker counts for the coordinator it has at the later one; what came from workers
    that had another one before is given apart (``moved_change``).  Blanks around counter names are dropped and ``renamed``
    leads old names to new ones, so a counter's history goes on across its renaming.  A value that falls has started anew.
    """
    name = F.trim("stat_name")
    if renamed:
        known = F.create_map(*[F.lit(text) for pair in renamed.items() for text in pair])
        name = F.coalesce(known[name], name)
    led_by = F.struct(*[F.coalesce(f"coordinator_{part}", own).alias(f"coordinator_{part}")
                        for part, own in (("inst_id", "inst_id"), ("id", "session_id"), ("serial", "session_serial"))])
    values = counters.groupBy(*SESSION, "snap_id", name.alias("stat_name")).agg(F.max("value").alias("value"), F.max(led_by).alias("led_by"))
    snapshots = counters.select("dbid", "snap_id").distinct().withColumn(
        "from_snap_id", F.lag("snap_id").over(Window.partitionBy("dbid").orderBy("snap_id")))
    before = lambda c: F.lag(c).over(Window.partitionBy(*SESSION, "stat_name").orderBy("snap_id")).alias(f"_{c}")
    changes = values.select("*", before("value"), before("snap_id"), before("led_by")).join(snapshots, ["dbid", "snap_id"]).where(
        F.col("_snap_id") == F.col("from_snap_id"))
    change = F.when(F.col("value") < F.col("_value"), F.col("value")).otherwise(F.col("value") - F.col("_value"))
    return changes.groupBy("dbid", "from_snap_id", "snap_id", "led_by", "stat_name").agg(
        F.sum(change).alias("change"), F.count("*").alias("sessions"),
        F.sum(F.when(F.col("led_by") != F.col("_led_by"), change).otherwise(0)).alias("moved_change")).select(
        "dbid", "from_snap_id", "snap_id", "led_by.*", "stat_name", "change", "sessions", "moved_change")
