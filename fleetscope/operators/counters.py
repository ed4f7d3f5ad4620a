"""Cumulative counters: deltas, snapshot differences, rates and ratios.

Counters are stored long: one row per snapshot, entity and counter name.
Only differences mean anything, and a value that falls marks a restart (of
the instance, or a reused session id).  Windows are partitioned by the full
counter key, so a window partition holds one counter's history only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.expr import seconds_between
from fleetscope.session import stage

#: Identity of one cumulative counter; NULL parts compare equal.
COUNTER_KEY = ["dbid", "inst_id", "scope", "sid", "serial", "stat_class", "stat_name"]
#: Identity of one session.
SESSION_KEY = ["dbid", "inst_id", "sid", "serial"]
#: Wait events that mean the session was idle.
IDLE_EVENTS = ["client message idle", "worker dequeue idle"]


def counter_deltas(counters: DataFrame, key: Sequence[str] = COUNTER_KEY, ts: str = "snap_time",
                   value: str = "value") -> DataFrame:
    """Difference from the key's previous row by time; a fall is a reset (delta = value); NULL first.

    Adds ``delta`` and ``prev_time`` (the previous row's time).
    """
    w = Window.partitionBy(*key).orderBy(ts, "snap_id")
    prev = F.lag(value).over(w)
    return (counters.withColumn("_prev", prev).withColumn("prev_time", F.lag(ts).over(w))
            .withColumn("delta", F.when(F.col("_prev").isNull(), F.lit(None).cast("long"))
                        .when(F.col(value) < F.col("_prev"), F.col(value))
                        .otherwise(F.col(value) - F.col("_prev")))
            .drop("_prev"))


def _null_safe_on(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def snapshot_pair(counters: DataFrame, begin_snap: int, end_snap: int, key: Sequence[str] = COUNTER_KEY) -> DataFrame:
    """Rows of the end snapshot, each with its change since the begin snapshot.

    ``delta`` = end value minus begin value (0 when the key is new);
    ``start`` = the begin snapshot time, or the session's logon for a new key;
    ``interval_s`` = seconds from start to the end time, at least 1 (NULL
    without a start); ``in_begin`` tells whether the key was in the begin
    snapshot.
    """
    e = counters.where(F.col("snap_id") == end_snap)
    b = counters.where(F.col("snap_id") == begin_snap).select(
        *key, F.col("value").alias("_b_value"), F.col("snap_time").alias("_b_time"))
    j = e.join(b, _null_safe_on(e, b, key), "left").select(e["*"], "_b_value", "_b_time")
    start = F.when(F.col("_b_time").isNotNull(), F.col("_b_time")).otherwise(F.col("logon_time"))
    # Two snapshots only: staged once, since reports read the pairs several times.
    return stage(j.withColumn("delta", F.col("value") - F.coalesce(F.col("_b_value"), F.lit(0)))
                 .withColumn("start", start)
                 .withColumn("interval_s", F.when(start.isNotNull(),
                                                  F.greatest(seconds_between(start, "snap_time"), F.lit(1.0))))
                 .withColumn("in_begin", F.col("_b_time").isNotNull())
                 .drop("_b_value", "_b_time"))


def snapshot_diff(counters: DataFrame, begin_snap: int, end_snap: int) -> DataFrame:
    """Changes between two snapshots with rate per second and percent of wall time for wait time."""
    p = snapshot_pair(counters, begin_snap, end_snap).where(F.col("delta") != 0)
    return p.select(
        *COUNTER_KEY, "delta", "interval_s", (F.col("delta") / F.col("interval_s")).alias("rate_per_s"),
        F.when(F.col("stat_class") == "WAIT_US",
               F.lit(100.0) * F.col("delta") / (F.col("interval_s") * F.lit(1e6))).alias("pct_wall"))


def wide_deltas(pairs: DataFrame, names: Sequence[str], by: Sequence[str], stat_class: str = "STAT",
                missing_zero: bool = True) -> DataFrame:
    """One row per entity with one delta column per counter name (0 when missing)."""
    df = pairs.where(F.col("stat_class") == stat_class)
    cols = []
    for n in names:
        v = F.sum(F.when(F.col("stat_name") == n, F.col("delta")))
        cols.append((F.coalesce(v, F.lit(0)) if missing_zero else v).alias(n))
    return df.groupBy(*by).agg(*cols)


def session_intervals(pairs: DataFrame) -> DataFrame:
    """Per session at the end snapshot: its interval in seconds.

    The interval starts at the begin snapshot when the session has any row
    there, else at its logon, and is at least one second.
    """
    return pairs.groupBy(*SESSION_KEY).agg(
        F.max(F.when(F.col("in_begin"), F.col("interval_s"))).alias("_b_int"),
        F.max(F.when(~F.col("in_begin"), F.col("interval_s"))).alias("_l_int"),
        F.max(F.col("in_begin").cast("int")).alias("_any_b"),
    ).select(*SESSION_KEY, F.when(F.col("_any_b") == 1, F.col("_b_int")).otherwise(F.col("_l_int"))
             .alias("interval_s"))


def ratio_or_null(n: str | Column, d: str | Column) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(d) if isinstance(d, str) else d
    return F.when(d != 0, n.cast("double") / d)
