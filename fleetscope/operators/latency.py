"""Latency distributions from sampled waits and cumulative wait histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.expr import floor_div, pow2_ceil, pow2_floor, seconds_between
from fleetscope.session import stage


def latency_histogram(samples: DataFrame, weight: float = 1.0) -> DataFrame:
    """Histogram per event corrected for long waits being sampled more often.

    A wait of t microseconds lands in the smallest power-of-two bucket (ms) not
    below t / 1000 and stands for ``weight * max(1, 1e6 / t)`` waits.
    """
    t = F.col("time_waited_us")
    w = samples.where((F.col("session_state") == "WAITING") & (t > 0)).select(
        "dbid", "event", pow2_ceil(floor_div(t + 999, F.lit(1000))).alias("bucket_ms"),
        (F.lit(float(weight)) * F.greatest(F.lit(1.0), F.lit(1e6) / t)).alias("_w"))
    g = w.groupBy("dbid", "event", "bucket_ms").agg(F.count(F.lit(1)).alias("samples"),
                                                    F.sum("_w").alias("est_waits"))
    g = g.withColumn("est_time_ms", F.col("bucket_ms") * F.col("est_waits"))
    ev_total = F.sum("est_time_ms").over(Window.partitionBy("dbid", "event"))
    return g.select("dbid", "event", "bucket_ms", "samples", "est_waits", "est_time_ms",
                    (F.lit(100.0) * F.col("est_time_ms") / ev_total).alias("pct_event_time"))


def latency_bands(samples: DataFrame) -> DataFrame:
    """Unweighted counts per power-of-two lower bound in microseconds, with shares of event and total."""
    w = samples.where(F.col("session_state") == "WAITING").select(
        "dbid", "event", "time_waited_us", pow2_floor("time_waited_us").alias("lower_us"))
    g = w.groupBy("dbid", "event", "lower_us").agg(F.count(F.lit(1)).alias("samples"),
                                                   F.avg("time_waited_us").alias("avg_wait_us"))
    ev = F.sum("samples").over(Window.partitionBy("dbid", "event"))
    db = F.sum("samples").over(Window.partitionBy("dbid"))
    return g.select("dbid", "event", "lower_us", "samples", "avg_wait_us",
                    (F.lit(100.0) * F.col("samples") / ev).alias("pct_event"),
                    (F.lit(100.0) * F.col("samples") / db).alias("pct_total"))


def histogram_deltas(hist: DataFrame) -> DataFrame:
    """Per bucket: change in wait count since the previous snapshot (raw count on the first row or after a restart),
    and seconds since the instance's previous snapshot."""
    key = ["dbid", "inst_id", "event_name", "bound_ms"]
    w = Window.partitionBy(*key).orderBy("snap_time", "snap_id")
    prev = F.lag("wait_count").over(w)
    d = hist.withColumn("_prev", prev).withColumn(
        "delta", F.when(F.col("_prev").isNull() | (F.col("wait_count") < F.col("_prev")), F.col("wait_count"))
        .otherwise(F.col("wait_count") - F.col("_prev")))
    snaps = hist.select("dbid", "inst_id", "snap_time").distinct()
    snaps = snaps.withColumn("_prev_time", F.lag("snap_time").over(
        Window.partitionBy("dbid", "inst_id").orderBy("snap_time")))
    return d.join(snaps, ["dbid", "inst_id", "snap_time"]).withColumn(
        "elapsed_s", seconds_between("_prev_time", "snap_time")).drop("_prev", "_prev_time")


def histogram_rates(hist: DataFrame, factor: float = 0.75, first_factor: float = 0.75) -> DataFrame:
    """Waits per second and estimated milliseconds per second for every bucket and snapshot."""
    d = histogram_deltas(hist)
    wps = F.col("delta") / F.col("elapsed_s")
    f = F.when(F.col("bound_ms") == 1, F.lit(first_factor)).otherwise(F.lit(factor))
    return d.select("dbid", "inst_id", "event_name", "bound_ms", "snap_id", "snap_time", "delta",
                    wps.alias("waits_per_s"), (f * F.col("bound_ms") * wps).alias("ms_per_s"))


def heatmap_levels(cells: DataFrame) -> DataFrame:
    """Colour levels of a heat map grid: ``ceil(6 * v / max)`` for frequency and intensity, 0 for v or max <= 0."""
    mx = cells.agg(F.max("frequency").alias("_mf"), F.max("intensity").alias("_mi"))
    c = cells.crossJoin(F.broadcast(mx))

    def level(v, m):
        return F.when((F.col(v) <= 0) | (F.col(m) <= 0), F.lit(0)).otherwise(
            F.ceil(F.lit(6.0) * F.col(v) / F.col(m))).cast("int")

    return c.select("col", "bucket", "frequency", "intensity", level("frequency", "_mf").alias("level_f"),
                    level("intensity", "_mi").alias("level_i"),
                    F.when(F.col("frequency") > 0, F.col("intensity") / F.col("frequency")).alias("mean_ms"))


def histogram_row(bins: int = 11):
    """Heat map row of a power-of-two bound: log2(bound_ms), capped at ``bins``."""
    return F.least(F.lit(bins), (F.length(F.bin("bound_ms")) - 1)).cast("int")


def histogram_totals(hist: DataFrame, bins: int = 11, by: Sequence[Column] = ()) -> DataFrame:
    """Per snapshot and heat map row: wait count and estimated time summed over instances, and snapshot time."""
    return hist.groupBy("snap_id", *by, histogram_row(bins).alias("bucket")).agg(
        F.sum("wait_count").alias("count"), F.sum(F.col("wait_count") * F.col("bound_ms") * F.lit(0.75)).alias("est"),
        F.max("snap_time").alias("snap_time"))


def heatmap_intervals(totals: DataFrame, bins: int = 11) -> DataFrame:
    """Frequency and intensity per consecutive snapshot interval and row, from per-snapshot totals.

    Returns ``snap_id, bucket, frequency, intensity`` for every snapshot that
    has a predecessor; a row missing from a snapshot counts 0.
    """
    snaps = totals.groupBy("snap_id").agg(F.max("snap_time").alias("snap_time"))
    order = Window.orderBy("snap_id")
    snaps = snaps.withColumn("_prev_snap", F.lag("snap_id").over(order)) \
        .withColumn("_prev_time", F.lag("snap_time").over(order))
    buckets = totals.sparkSession.range(bins + 1).select(F.col("id").cast("int").alias("bucket"))
    grid = snaps.crossJoin(F.broadcast(buckets))
    cur = totals.select("snap_id", "bucket", F.col("count").alias("_count"), F.col("est").alias("_est"))
    prev = totals.select(F.col("snap_id").alias("_prev_snap"), "bucket", F.col("count").alias("_pc"),
                         F.col("est").alias("_pe"))
    g = (grid.where(F.col("_prev_snap").isNotNull()).join(cur, ["snap_id", "bucket"], "left")
         .join(prev, ["_prev_snap", "bucket"], "left"))
    el = seconds_between("_prev_time", "snap_time")
    dc = F.coalesce("_count", F.lit(0)) - F.coalesce("_pc", F.lit(0))
    de = F.coalesce("_est", F.lit(0.0)) - F.coalesce("_pe", F.lit(0.0))
    return g.select("snap_id", "bucket", F.ceil(dc / el).cast("long").alias("frequency"),
                    F.floor(de / el + F.lit(0.5)).cast("long").alias("intensity"))


def heatmap_from_totals(totals: DataFrame, bins: int = 11, columns: int = 90) -> DataFrame:
    """Time-by-latency grid of ``columns + 1`` intervals (newest last) by ``bins + 1`` rows, with colour levels."""
    iv = heatmap_intervals(totals, bins)
    order = iv.select("snap_id").distinct()
    order = order.withColumn("_age", F.row_number().over(Window.orderBy(F.col("snap_id").desc())) - 1)
    placed = iv.join(order, "snap_id").withColumn("col", (F.lit(columns) - F.col("_age")).cast("int")) \
        .where(F.col("col") >= 0)
    spark = totals.sparkSession
    cells = (spark.range(columns + 1).select(F.col("id").cast("int").alias("col"))
             .crossJoin(spark.range(bins + 1).select(F.col("id").cast("int").alias("bucket"))))
    grid = cells.join(placed.select("col", "bucket", "frequency", "intensity"), ["col", "bucket"], "left") \
        .fillna(0, subset=["frequency", "intensity"])
    return heatmap_levels(grid)


def latency_heatmap(hist: DataFrame, bins: int = 11, columns: int = 90) -> DataFrame:
    """Heat map grid of one event's histogram snapshots (see ``heatmap_from_totals``)."""
    # One row per snapshot and latency row: staged once, read by every later step.
    return heatmap_from_totals(stage(histogram_totals(hist, bins)), bins, columns)
