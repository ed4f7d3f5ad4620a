"""Reports across the fleet: contention hotspots and one line per database and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.sources.tables import read_distinct, read_table

#: Ticks in a day: one sample every ten seconds.
DAY_TICKS = 8640
HOTSPOTS = 10
QUEUE_COUNTERS = ["buffer busy", "row lock wait"]


def contention_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sessions that waited most often for shared buffers and row locks in each database."""
    counters = read_table(spark, base_dir, "session_counters").where(
        (F.col("scope") == "SESSION") & (F.col("stat_class") == "WAITS") & F.col("stat_name").isin(QUEUE_COUNTERS))
    highest, lowest = F.max("value"), F.min("value")
    spots = counters.groupBy("dbid", "inst_id", "instance_startup", "sid", "serial", "stat_name").agg(
        highest.alias("highest"), F.nullif(highest - lowest, F.lit(0)).alias("spread"))
    order = Window.partitionBy("dbid").orderBy(F.desc("highest"), "inst_id", "sid", "serial", "stat_name", "instance_startup")
    return spots.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= HOTSPOTS).select(
        "dbid", "rank", "inst_id", "instance_startup", "sid", "serial", "stat_name", "highest", "spread")


CONTENTION_HOTSPOTS_SQL = f"""
WITH h AS (SELECT dbid, inst_id, instance_startup, sid, serial, stat_name, max(value) AS highest, nullif(max(value) - min(value), 0) AS spread
           FROM session_counters WHERE scope = 'SESSION' AND stat_class = 'WAITS' AND stat_name IN ('buffer busy', 'row lock wait') GROUP BY ALL)
SELECT dbid, row_number() OVER (PARTITION BY dbid ORDER BY highest DESC NULLS LAST, inst_id NULLS FIRST, sid NULLS FIRST, serial NULLS FIRST,
                                stat_name, instance_startup NULLS FIRST) AS rank,
       inst_id, instance_startup, sid, serial, stat_name, highest, spread
FROM h QUALIFY rank <= {HOTSPOTS}
"""


def _leader(name: str, weight: str) -> Column:
    """A group's ``name`` of the largest ``weight``; ties go to the smallest text."""
    best = F.struct(F.col(weight).isNull().alias("none"), (-F.col(weight)).alias("least"), F.col(name).alias("name"))
    return F.min(F.when(F.col(name).isNotNull(), best))["name"]


def daily_fleet_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per database and day: load, main wait, blocking, work done, costliest statement and restarts."""
    keys = ["dbid", "day"]
    samples = read_distinct(spark, base_dir, "activity_samples", ["sample_time", "event", "blocking_session"])
    events = samples.groupBy("dbid", F.to_date("sample_time").alias("day"), F.coalesce("event", F.lit("ON CPU")).alias("event")).agg(
        F.count("*").alias("samples"), F.count("blocking_session").alias("blocked"))
    load = events.groupBy(keys).agg(
        (F.sum("samples") / DAY_TICKS).alias("aas"), _leader("event", "samples").alias("top_event"),
        (100.0 * F.sum("blocked") / F.sum("samples")).alias("blocked_pct"))
    history = read_distinct(spark, base_dir, "statement_history", ["begin_time", "executions_delta", "elapsed_us_delta"])
    statements = history.groupBy("dbid", F.to_date("begin_time").alias("day"), "sql_id").agg(
        F.sum("executions_delta").alias("executions"), F.sum("elapsed_us_delta").alias("elapsed"))
    work = statements.groupBy(keys).agg(
        F.sum("executions").alias("executions"), (F.sum("elapsed") / 1e6).alias("elapsed_s"),
        _leader("sql_id", "elapsed").alias("top_sql_id"))
    starts = read_table(spark, base_dir, "session_counters").where("instance_startup IS NOT NULL").select(
        "dbid", F.to_date("instance_startup").alias("day"), "inst_id", "instance_startup").distinct()
    restarts = starts.groupBy(keys).agg(F.count("*").alias("restarts"))
    return load.join(work, keys, "full").join(restarts, keys, "left").select(
        *keys, F.coalesce("aas", F.lit(0.0)).alias("aas"), "top_event", "blocked_pct",
        F.coalesce("executions", F.lit(0)).cast("long").alias("executions"), F.coalesce("elapsed_s", F.lit(0.0)).alias("elapsed_s"),
        "top_sql_id", F.coalesce("restarts", F.lit(0)).cast("long").alias("restarts"))


DAILY_FLEET_REPORT_SQL = f"""
WITH s AS (SELECT dbid, sample_time::DATE AS day, coalesce(event, 'ON CPU') AS event, count(*) AS n, count(blocking_session) AS blocked
           FROM (SELECT DISTINCT * FROM activity_samples) GROUP BY ALL),
l AS (SELECT dbid, day, sum(n) / {DAY_TICKS} AS aas, first(event ORDER BY n DESC, event) AS top_event,
             100.0 * sum(blocked) / sum(n) AS blocked_pct FROM s GROUP BY ALL),
h AS (SELECT dbid, begin_time::DATE AS day, sql_id, sum(executions_delta) AS executions, sum(elapsed_us_delta) AS elapsed
      FROM (SELECT DISTINCT * FROM statement_history) GROUP BY ALL),
w AS (SELECT dbid, day, sum(executions) AS executions, sum(elapsed) / 1e6 AS elapsed_s,
             first(sql_id ORDER BY elapsed DESC NULLS LAST, sql_id) FILTER (WHERE sql_id IS NOT NULL) AS top_sql_id FROM h GROUP BY ALL),
r AS (SELECT dbid, instance_startup::DATE AS day, count(DISTINCT (inst_id, instance_startup)) AS restarts FROM session_counters GROUP BY ALL)
SELECT dbid, day, coalesce(aas, 0) AS aas, top_event, blocked_pct, coalesce(executions, 0)::BIGINT AS executions,
       coalesce(elapsed_s, 0) AS elapsed_s, top_sql_id, coalesce(restarts, 0) AS restarts
FROM l FULL JOIN w USING (dbid, day) LEFT JOIN r USING (dbid, day)
"""
