"""Reports over cumulative counters and latency histograms, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.expr import seconds_between, ts_lit
from fleetscope.operators import counters as C
from fleetscope.sources.tables import read_distinct

BEGIN_SNAP = 9010
END_SNAP = 9020


def _counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_distinct(spark, base_dir, "session_counters")


_DEDUP = "SELECT DISTINCT * FROM session_counters"
_KEY = "dbid, inst_id, scope, sid, serial, stat_class, stat_name"
_SQL_DELTAS = f"""
d AS (SELECT *, CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END AS delta
      FROM (SELECT *, lag(value) OVER w AS prev, lag(snap_time) OVER w AS prev_time
            FROM c WINDOW w AS (PARTITION BY {_KEY} ORDER BY snap_time, snap_id)))
"""
_NULL_SAFE = " AND ".join(f"e.{k} IS NOT DISTINCT FROM b.{k}" for k in C.COUNTER_KEY)
_SQL_PAIR = f"""
e AS (SELECT * FROM c WHERE snap_id = {END_SNAP}),
b AS (SELECT * FROM c WHERE snap_id = {BEGIN_SNAP}),
p AS (SELECT e.*, e.value - coalesce(b.value, 0) AS delta, b.snap_time IS NOT NULL AS in_begin,
             CASE WHEN coalesce(b.snap_time, e.logon_time) IS NOT NULL THEN
               greatest(date_diff('microsecond', coalesce(b.snap_time, e.logon_time), e.snap_time) / 1e6, 1.0)
             END AS interval_s
      FROM e LEFT JOIN b ON {_NULL_SAFE})
"""


def counter_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of every counter since its previous snapshot, resets taken as restarts."""
    d = C.counter_deltas(_counters(spark, base_dir))
    return d.select(*C.COUNTER_KEY, "snap_id", "snap_time", "value", "delta")


COUNTER_DELTAS_SQL = f"""
WITH c AS ({_DEDUP}), {_SQL_DELTAS}
SELECT {_KEY}, snap_id, snap_time, value, delta FROM d
"""


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter changes between snapshots 9010 and 9020 with rates."""
    return C.snapshot_diff(_counters(spark, base_dir), BEGIN_SNAP, END_SNAP)


SNAPSHOT_DIFF_SQL = f"""
WITH c AS ({_DEDUP}), {_SQL_PAIR}
SELECT {_KEY}, delta, interval_s, delta / interval_s AS rate_per_s,
       CASE WHEN stat_class = 'WAIT_US' THEN 100.0 * delta / (interval_s * 1e6) END AS pct_wall
FROM p WHERE delta <> 0
"""

SESSION_STATS = ["db_time_cs", "cpu_time_cs", "logical_reads", "physical_reads", "execute_count"]


def session_delta_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: counter changes between two snapshots beside its sampled activity in between."""
    c = _counters(spark, base_dir)
    pairs = C.snapshot_pair(c.where(F.col("scope") == "SESSION"), BEGIN_SNAP, END_SNAP)
    sessions = pairs.select(*C.SESSION_KEY).distinct()
    wide = sessions.join(C.wide_deltas(pairs, SESSION_STATS, C.SESSION_KEY), C.SESSION_KEY, "left").fillna(
        0, subset=SESSION_STATS)
    times = (c.where(F.col("snap_id").isin(BEGIN_SNAP, END_SNAP)).groupBy("dbid", "inst_id")
             .agg(F.min(F.when(F.col("snap_id") == BEGIN_SNAP, F.col("snap_time"))).alias("_t0"),
                  F.min(F.when(F.col("snap_id") == END_SNAP, F.col("snap_time"))).alias("_t1")))
    s = read_distinct(spark, base_dir, "activity_samples", ["session_serial", "sample_time", "event"]).select(
        "dbid", "inst_id", F.col("session_id").alias("sid"), F.col("session_serial").alias("serial"),
        "sample_time", F.coalesce("event", F.lit("ON CPU")).alias("_label"))
    act = (s.join(times, ["dbid", "inst_id"])
           .where((F.col("sample_time") >= F.col("_t0")) & (F.col("sample_time") <= F.col("_t1")))
           .join(sessions, C.SESSION_KEY, "left_semi"))
    per_label = act.groupBy(*C.SESSION_KEY, "_label").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_label.groupBy(*C.SESSION_KEY).agg(F.sum("_n").alias("samples"))
    top = (per_label.withColumn("_r", F.row_number().over(
        Window.partitionBy(*C.SESSION_KEY).orderBy(F.col("_n").desc(), F.col("_label"))))
        .where(F.col("_r") == 1).select(*C.SESSION_KEY, F.col("_label").alias("top_event")))
    out = (wide.join(agg, C.SESSION_KEY, "left").join(top, C.SESSION_KEY, "left")
           .withColumn("samples", F.coalesce("samples", F.lit(0)).cast("long")))
    moved = sum((F.col(n) != 0).cast("int") for n in SESSION_STATS)
    return out.where((moved > 0) | (F.col("samples") > 0)).select(*C.SESSION_KEY, *SESSION_STATS, "samples",
                                                                  "top_event")


_WIDE = ", ".join(f"coalesce(sum(delta) FILTER (WHERE stat_class = 'STAT' AND stat_name = '{n}'), 0) AS {n}"
                  for n in SESSION_STATS)

SESSION_DELTA_REPORT_SQL = f"""
WITH c AS ({_DEDUP}), {_SQL_PAIR},
w AS (SELECT dbid, inst_id, sid, serial, {_WIDE} FROM p WHERE scope = 'SESSION' GROUP BY dbid, inst_id, sid, serial),
t AS (SELECT dbid, inst_id, min(snap_time) FILTER (WHERE snap_id = {BEGIN_SNAP}) AS t0,
             min(snap_time) FILTER (WHERE snap_id = {END_SNAP}) AS t1 FROM c GROUP BY dbid, inst_id),
a AS (SELECT s.dbid, s.inst_id, s.session_id AS sid, s.session_serial AS serial,
             coalesce(event, 'ON CPU') AS label, count(*) AS n
      FROM (SELECT DISTINCT * FROM activity_samples) s JOIN t USING (dbid, inst_id)
      WHERE s.sample_time BETWEEN t.t0 AND t.t1 GROUP BY ALL),
ag AS (SELECT dbid, inst_id, sid, serial, sum(n) AS samples FROM a GROUP BY ALL),
top AS (SELECT dbid, inst_id, sid, serial, label AS top_event FROM a
        QUALIFY row_number() OVER (PARTITION BY dbid, inst_id, sid, serial ORDER BY n DESC, label) = 1)
SELECT w.dbid, w.inst_id, w.sid, w.serial, {", ".join(SESSION_STATS)}, CAST(coalesce(samples, 0) AS BIGINT) AS samples,
       top.top_event
FROM w LEFT JOIN ag USING (dbid, inst_id, sid, serial) LEFT JOIN top USING (dbid, inst_id, sid, serial)
WHERE {" OR ".join(f"{n} <> 0" for n in SESSION_STATS)} OR coalesce(samples, 0) > 0
"""

DERIVED_INPUTS = ["physical_read_bytes", "physical_reads", "execute_count", "parse_count_total", "parse_count_hard",
                  "logical_reads", "net_bytes_sent", "net_bytes_received", "net_round_trips", "redo_bytes",
                  "user_commits"]
#: Derived ratios: output name, numerator counter, divisor counter.
DERIVED_RATIOS = [
    ("bytes_per_read", "physical_read_bytes", "physical_reads"),
    ("execs_per_parse", "execute_count", "parse_count_total"),
    ("parses_per_hard", "parse_count_total", "parse_count_hard"),
    ("gets_per_exec", "logical_reads", "execute_count"),
    ("sent_per_trip", "net_bytes_sent", "net_round_trips"),
    ("received_per_trip", "net_bytes_received", "net_round_trips"),
    ("redo_per_commit", "redo_bytes", "user_commits"),
]


def derived_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratios between one session's counter changes (a zero divisor gives NULL)."""
    pairs = C.snapshot_pair(_counters(spark, base_dir).where(F.col("scope") == "SESSION"), BEGIN_SNAP, END_SNAP)
    sessions = pairs.select(*C.SESSION_KEY).distinct()
    wide = sessions.join(C.wide_deltas(pairs, DERIVED_INPUTS, C.SESSION_KEY), C.SESSION_KEY, "left").fillna(
        0, subset=DERIVED_INPUTS)
    return wide.select(*C.SESSION_KEY, *[C.ratio_or_null(n, d).alias(o) for o, n, d in DERIVED_RATIOS])


_DWIDE = ", ".join(f"coalesce(sum(delta) FILTER (WHERE stat_class = 'STAT' AND stat_name = '{n}'), 0) AS {n}"
                   for n in DERIVED_INPUTS)

DERIVED_METRICS_SQL = f"""
WITH c AS ({_DEDUP}), {_SQL_PAIR},
w AS (SELECT dbid, inst_id, sid, serial, {_DWIDE} FROM p WHERE scope = 'SESSION' GROUP BY dbid, inst_id, sid, serial)
SELECT dbid, inst_id, sid, serial,
       {", ".join(f"CASE WHEN {d} <> 0 THEN CAST({n} AS DOUBLE) / {d} END AS {o}" for o, n, d in DERIVED_RATIOS)}
FROM w
"""


def unaccounted_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each session's wall time spent neither in the database nor idle."""
    pairs = C.snapshot_pair(_counters(spark, base_dir).where(F.col("scope") == "SESSION"), BEGIN_SNAP, END_SNAP)
    intervals = C.session_intervals(pairs).where(F.col("interval_s").isNotNull())
    parts = pairs.groupBy(*C.SESSION_KEY).agg(
        F.coalesce(F.sum(F.when((F.col("stat_class") == "STAT") & (F.col("stat_name") == "db_time_cs"),
                                F.col("delta"))), F.lit(0)).alias("_db_cs"),
        F.coalesce(F.sum(F.when((F.col("stat_class") == "WAIT_US") & F.col("stat_name").isin(*C.IDLE_EVENTS),
                                F.col("delta"))), F.lit(0)).alias("_idle_us"))
    j = intervals.join(parts, C.SESSION_KEY)
    db_s = F.col("_db_cs") / F.lit(100.0)
    idle_s = F.col("_idle_us") / F.lit(1e6)
    return j.select(*C.SESSION_KEY, F.col("interval_s").alias("wall_s"), db_s.alias("db_time_s"),
                    idle_s.alias("idle_wait_s"),
                    (F.lit(100.0) * (F.col("interval_s") - db_s - idle_s) / F.col("interval_s")).alias(
                        "unaccounted_pct"))


_IDLE_LIST = ", ".join(f"'{e}'" for e in C.IDLE_EVENTS)

UNACCOUNTED_TIME_SQL = f"""
WITH c AS ({_DEDUP}), {_SQL_PAIR},
s AS (SELECT dbid, inst_id, sid, serial,
             CASE WHEN bool_or(in_begin) THEN max(interval_s) FILTER (WHERE in_begin)
                  ELSE max(interval_s) FILTER (WHERE NOT in_begin) END AS wall_s,
             coalesce(sum(delta) FILTER (WHERE stat_class = 'STAT' AND stat_name = 'db_time_cs'), 0) / 100.0 AS db_time_s,
             coalesce(sum(delta) FILTER (WHERE stat_class = 'WAIT_US' AND stat_name IN ({_IDLE_LIST})), 0) / 1e6
               AS idle_wait_s
      FROM p WHERE scope = 'SESSION' GROUP BY dbid, inst_id, sid, serial)
SELECT dbid, inst_id, sid, serial, wall_s, CAST(db_time_s AS DOUBLE) AS db_time_s, idle_wait_s,
       100.0 * (wall_s - db_time_s - idle_wait_s) / wall_s AS unaccounted_pct
FROM s WHERE wall_s IS NOT NULL
"""

#: Load profile columns: output name and counter (``soft_parses`` is derived).
LOAD_PROFILE = [
    ("executions", "execute_count"),
    ("user_calls", "user_calls"),
    ("commits", "user_commits"),
    ("parses", "parse_count_total"),
    ("hard_parses", "parse_count_hard"),
    ("physical_reads", "physical_reads"),
    ("logons", "logons_cumulative"),
]


def _instance_snapshots(counters: DataFrame) -> DataFrame:
    """Each instance snapshot with the instance's previous snapshot time."""
    snaps = (counters.where(F.col("scope") == "INSTANCE").groupBy("dbid", "inst_id", "snap_id")
             .agg(F.min("snap_time").alias("snap_time")))
    w = Window.partitionBy("dbid", "inst_id").orderBy("snap_time", "snap_id")
    return snaps.withColumn("_prev_snap_time", F.lag("snap_time").over(w))


def load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instance and snapshot interval: executions, calls, commits, parses, reads and volumes per second."""
    c = _counters(spark, base_dir).where(F.col("scope") == "INSTANCE")
    d = C.counter_deltas(c)
    snaps = _instance_snapshots(c).where(F.col("_prev_snap_time").isNotNull())
    names = [n for _, n in LOAD_PROFILE] + ["physical_read_bytes", "redo_bytes"]
    wide = d.where(F.col("stat_name").isin(*names)).groupBy("dbid", "inst_id", "snap_id").agg(
        *[F.sum(F.when(F.col("stat_name") == n, F.col("delta"))).alias(n) for n in names])
    j = snaps.join(wide, ["dbid", "inst_id", "snap_id"], "left")
    el = seconds_between("_prev_snap_time", "snap_time")
    return j.select(
        "dbid", "inst_id", "snap_id", el.alias("elapsed_s"),
        (F.col("execute_count") / el).alias("executions"), (F.col("user_calls") / el).alias("user_calls"),
        (F.col("user_commits") / el).alias("commits"), (F.col("parse_count_total") / el).alias("parses"),
        (F.col("parse_count_hard") / el).alias("hard_parses"),
        ((F.col("parse_count_total") - F.col("parse_count_hard")) / el).alias("soft_parses"),
        (F.col("physical_reads") / el).alias("physical_reads"),
        (F.col("physical_read_bytes") / F.lit(1048576.0) / el).alias("read_mib"),
        (F.col("redo_bytes") / F.lit(1048576.0) / el).alias("redo_mib"),
        (F.col("logons_cumulative") / el).alias("logons"))


LOAD_PROFILE_SQL = f"""
WITH c AS (SELECT * FROM ({_DEDUP}) WHERE scope = 'INSTANCE'), {_SQL_DELTAS},
sn AS (SELECT dbid, inst_id, snap_id, min(snap_time) AS snap_time FROM c GROUP BY ALL),
sp AS (SELECT *, lag(snap_time) OVER (PARTITION BY dbid, inst_id ORDER BY snap_time, snap_id) AS prev_time FROM sn),
w AS (SELECT dbid, inst_id, snap_id,
        {", ".join(f"sum(delta) FILTER (WHERE stat_name = '{n}') AS {n}" for n in
                   [n for _, n in LOAD_PROFILE] + ["physical_read_bytes", "redo_bytes"])}
      FROM d GROUP BY ALL),
j AS (SELECT sp.dbid, sp.inst_id, sp.snap_id, date_diff('microsecond', prev_time, snap_time) / 1e6 AS el, w.*
      FROM sp LEFT JOIN w USING (dbid, inst_id, snap_id) WHERE prev_time IS NOT NULL)
SELECT dbid, inst_id, snap_id, el AS elapsed_s, execute_count / el AS executions, user_calls / el AS user_calls,
       user_commits / el AS commits, parse_count_total / el AS parses, parse_count_hard / el AS hard_parses,
       (parse_count_total - parse_count_hard) / el AS soft_parses, physical_reads / el AS physical_reads,
       physical_read_bytes / 1048576.0 / el AS read_mib, redo_bytes / 1048576.0 / el AS redo_mib,
       logons_cumulative / el AS logons
FROM j
"""


def compare_runs(spark: SparkSession, base_dir: str, before: int = 9005, middle: int = 9010, after: int = 9015,
                 inst_id: int = 1, threshold: int = 0) -> DataFrame:
    """Cost of two runs from three instance snapshots of the smallest database."""
    c = _counters(spark, base_dir)
    first_db = c.agg(F.min("dbid").alias("dbid"))
    c = (c.join(F.broadcast(first_db), "dbid")
         .where((F.col("inst_id") == inst_id) & (F.col("scope") == "INSTANCE")
                & F.col("snap_id").isin(before, middle, after)))

    def v(snap: int):
        return F.max(F.when(F.col("snap_id") == snap, F.col("value")))

    g = c.groupBy("stat_class", "stat_name").agg(v(before).alias("_b"), v(middle).alias("_m"), v(after).alias("_a"))
    g = g.where(F.col("_b").isNotNull() & F.col("_m").isNotNull() & F.col("_a").isNotNull())
    r1, r2 = F.col("_m") - F.col("_b"), F.col("_a") - F.col("_m")
    out = g.select("stat_class", "stat_name", r1.alias("run1"), r2.alias("run2"), (r2 - r1).alias("diff"),
                   F.when(r1 != 0, r2.cast("double") / r1).alias("ratio"))
    return out.where(F.abs(F.col("diff")) > threshold)


COMPARE_RUNS_SQL = f"""
WITH c AS (SELECT * FROM ({_DEDUP}) WHERE dbid = (SELECT min(dbid) FROM session_counters) AND inst_id = 1
           AND scope = 'INSTANCE'),
g AS (SELECT stat_class, stat_name, max(value) FILTER (WHERE snap_id = 9005) AS b,
             max(value) FILTER (WHERE snap_id = 9010) AS m, max(value) FILTER (WHERE snap_id = 9015) AS a
      FROM c GROUP BY ALL)
SELECT stat_class, stat_name, m - b AS run1, a - m AS run2, (a - m) - (m - b) AS diff,
       CASE WHEN m - b <> 0 THEN CAST(a - m AS DOUBLE) / (m - b) END AS ratio
FROM g WHERE b IS NOT NULL AND m IS NOT NULL AND a IS NOT NULL AND abs((a - m) - (m - b)) > 0
"""


def cluster_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each instance counter's change per snapshot for both instances side by side, with the total."""
    d = C.counter_deltas(_counters(spark, base_dir).where(F.col("scope") == "INSTANCE"))
    d = d.where(F.col("delta").isNotNull())
    return d.groupBy("dbid", "snap_id", "stat_name").agg(
        F.sum(F.when(F.col("inst_id") == 1, F.col("delta"))).alias("inst1_delta"),
        F.sum(F.when(F.col("inst_id") == 2, F.col("delta"))).alias("inst2_delta"),
        F.sum("delta").alias("total"))


CLUSTER_METRICS_SQL = f"""
WITH c AS (SELECT * FROM ({_DEDUP}) WHERE scope = 'INSTANCE'), {_SQL_DELTAS}
SELECT dbid, snap_id, stat_name, sum(delta) FILTER (WHERE inst_id = 1) AS inst1_delta,
       sum(delta) FILTER (WHERE inst_id = 2) AS inst2_delta, sum(delta) AS total
FROM d WHERE delta IS NOT NULL GROUP BY dbid, snap_id, stat_name
"""


def wait_event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waits, time waited and mean wait per non-idle event, instance and snapshot."""
    c = _counters(spark, base_dir).where((F.col("scope") == "SESSION") & F.col("stat_class").isin("WAITS", "WAIT_US"))
    d = C.counter_deltas(c).where(~F.col("stat_name").isin(*C.IDLE_EVENTS))
    g = d.groupBy("dbid", "inst_id", "snap_id", F.col("stat_name").alias("event")).agg(
        F.sum(F.when(F.col("stat_class") == "WAITS", F.col("delta"))).alias("waits"),
        F.sum(F.when(F.col("stat_class") == "WAIT_US", F.col("delta"))).alias("time_us"),
        F.count("delta").alias("_n"))
    return g.where(F.col("_n") > 0).select(
        "dbid", "inst_id", "snap_id", "event", "waits", "time_us",
        F.when(F.col("waits") != 0, F.col("time_us") / F.col("waits")).alias("avg_wait_us"))


WAIT_EVENT_SUMMARY_SQL = f"""
WITH c AS (SELECT * FROM ({_DEDUP}) WHERE scope = 'SESSION' AND stat_class IN ('WAITS', 'WAIT_US')), {_SQL_DELTAS}
SELECT dbid, inst_id, snap_id, stat_name AS event, sum(delta) FILTER (WHERE stat_class = 'WAITS') AS waits,
       sum(delta) FILTER (WHERE stat_class = 'WAIT_US') AS time_us,
       CASE WHEN sum(delta) FILTER (WHERE stat_class = 'WAITS') <> 0 THEN
         sum(delta) FILTER (WHERE stat_class = 'WAIT_US') / sum(delta) FILTER (WHERE stat_class = 'WAITS') END
         AS avg_wait_us
FROM d WHERE stat_name NOT IN ({_IDLE_LIST})
GROUP BY ALL HAVING count(delta) > 0
"""

IO_INPUTS = [("read", "physical_read_bytes"), ("eligible", "cell_bytes_eligible"), ("returned", "cell_bytes_returned"),
             ("optimized", "cell_bytes_optimized"), ("skipped", "cell_bytes_skipped")]


def io_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read bytes split into flash, disk, skipped and returned, with offload savings."""
    pairs = C.snapshot_pair(_counters(spark, base_dir).where(F.col("scope") == "INSTANCE"), BEGIN_SNAP, END_SNAP)
    inst = pairs.select("dbid", "inst_id").distinct()
    w = inst.join(C.wide_deltas(pairs, [n for _, n in IO_INPUTS], ["dbid", "inst_id"]), ["dbid", "inst_id"], "left")
    w = w.fillna(0, subset=[n for _, n in IO_INPUTS])
    for out, n in IO_INPUTS:
        w = w.withColumnRenamed(n, out)
    return w.select(
        "dbid", "inst_id", "read", "eligible", "returned", "optimized", "skipped",
        (F.col("optimized") - F.col("skipped")).alias("flash"), (F.col("read") - F.col("optimized")).alias("disk"),
        F.when(F.col("read") != 0, F.lit(100.0) * (F.lit(1.0) - F.col("returned") / F.col("read"))).alias(
            "saving_read"),
        F.when(F.col("eligible") != 0, F.lit(100.0) * (F.lit(1.0) - F.col("returned") / F.col("eligible")))
        .otherwise(F.lit(0.0)).alias("saving_eligible"))


IO_EFFICIENCY_SQL = f"""
WITH c AS ({_DEDUP}), {_SQL_PAIR},
w AS (SELECT dbid, inst_id,
        {", ".join(f"coalesce(sum(delta) FILTER (WHERE stat_class = 'STAT' AND stat_name = '{n}'), 0) AS {o}"
                   for o, n in IO_INPUTS)}
      FROM p WHERE scope = 'INSTANCE' GROUP BY dbid, inst_id)
SELECT dbid, inst_id, read, eligible, returned, optimized, skipped, optimized - skipped AS flash,
       read - optimized AS disk,
       CASE WHEN read <> 0 THEN 100.0 * (1.0 - returned / read) END AS saving_read,
       CASE WHEN eligible <> 0 THEN 100.0 * (1.0 - returned / eligible) ELSE 0.0 END AS saving_eligible
FROM w
"""

#: Health checks: name, limit in percent, kind (floor or ceiling).
HEALTH_LIMITS = [
    ("dictionary", 90, "floor"),
    ("library", 99, "floor"),
    ("buffer", 89, "floor"),
    ("latch", 98, "floor"),
    ("disk_sorts", 5, "ceiling"),
    ("rollback", 5, "ceiling"),
    ("dispatcher", 50, "ceiling"),
]


def health_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven cumulative efficiency percentages per instance against fixed floors and ceilings."""
    c = _counters(spark, base_dir).where(F.col("scope") == "INSTANCE")
    last = c.groupBy("dbid", "inst_id").agg(F.max("snap_id").alias("snap_id"))
    cur = c.join(last, ["dbid", "inst_id", "snap_id"], "left_semi")
    names = ["dict_cache_misses", "dict_cache_gets", "library_reloads", "library_pins", "physical_reads",
             "db_block_gets", "consistent_gets", "latch_misses", "latch_gets", "sorts_disk", "sorts_memory",
             "undo_header_waits", "undo_header_gets", "dispatcher_busy_cs", "dispatcher_idle_cs"]
    w = cur.groupBy("dbid", "inst_id").agg(
        *[F.max(F.when((F.col("stat_class") == "STAT") & (F.col("stat_name") == n), F.col("value"))).alias(n)
          for n in names])
    col = F.col

    def one_minus(n, d):
        return F.lit(100.0) * (F.lit(1.0) - C.ratio_or_null(n, d))

    busy_idle = col("dispatcher_busy_cs") + col("dispatcher_idle_cs")
    values = {
        "dictionary": one_minus(col("dict_cache_misses"), col("dict_cache_gets") + col("dict_cache_misses")),
        "library": one_minus(col("library_reloads"), col("library_pins") + col("library_reloads")),
        "buffer": one_minus(col("physical_reads"), col("db_block_gets") + col("consistent_gets")),
        "latch": one_minus(col("latch_misses"), col("latch_gets")),
        "disk_sorts": F.lit(100.0) * C.ratio_or_null(col("sorts_disk"), col("sorts_memory")),
        "rollback": F.lit(100.0) * C.ratio_or_null(col("undo_header_waits"), col("undo_header_gets")),
        "dispatcher": F.when(busy_idle == 0, F.lit(0.0)).otherwise(
            F.lit(100.0) * C.ratio_or_null(col("dispatcher_busy_cs"), busy_idle)),
    }
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), values[name].alias("value"),
                              F.lit(limit).alias("limit_pct"), F.lit(kind).alias("kind"))
                     for name, limit, kind in HEALTH_LIMITS])
    x = w.select("dbid", "inst_id", F.inline(rows))
    passed = F.when(F.col("kind") == "floor", F.col("value") >= F.col("limit_pct")).otherwise(
        F.col("value") <= F.col("limit_pct"))
    return x.select("dbid", "inst_id", "check_name", "value", F.col("limit_pct").cast("int").alias("limit_pct"),
                    "kind", passed.alias("passed"))


_HC_VALUES = {
    "dictionary": "100.0 * (1.0 - CASE WHEN dict_cache_gets + dict_cache_misses <> 0 THEN "
                  "CAST(dict_cache_misses AS DOUBLE) / (dict_cache_gets + dict_cache_misses) END)",
    "library": "100.0 * (1.0 - CASE WHEN library_pins + library_reloads <> 0 THEN "
               "CAST(library_reloads AS DOUBLE) / (library_pins + library_reloads) END)",
    "buffer": "100.0 * (1.0 - CASE WHEN db_block_gets + consistent_gets <> 0 THEN "
              "CAST(physical_reads AS DOUBLE) / (db_block_gets + consistent_gets) END)",
    "latch": "100.0 * (1.0 - CASE WHEN latch_gets <> 0 THEN CAST(latch_misses AS DOUBLE) / latch_gets END)",
    "disk_sorts": "100.0 * CASE WHEN sorts_memory <> 0 THEN CAST(sorts_disk AS DOUBLE) / sorts_memory END",
    "rollback": "100.0 * CASE WHEN undo_header_gets <> 0 THEN CAST(undo_header_waits AS DOUBLE) / undo_header_gets END",
    "dispatcher": "CASE WHEN dispatcher_busy_cs + dispatcher_idle_cs = 0 THEN 0.0 ELSE 100.0 * "
                  "CAST(dispatcher_busy_cs AS DOUBLE) / (dispatcher_busy_cs + dispatcher_idle_cs) END",
}
_HC_NAMES = ["dict_cache_misses", "dict_cache_gets", "library_reloads", "library_pins", "physical_reads",
             "db_block_gets", "consistent_gets", "latch_misses", "latch_gets", "sorts_disk", "sorts_memory",
             "undo_header_waits", "undo_header_gets", "dispatcher_busy_cs", "dispatcher_idle_cs"]

HEALTH_CHECKS_SQL = f"""
WITH c AS (SELECT * FROM ({_DEDUP}) WHERE scope = 'INSTANCE'),
l AS (SELECT dbid, inst_id, max(snap_id) AS snap_id FROM c GROUP BY ALL),
w AS (SELECT dbid, inst_id,
        {", ".join(f"max(value) FILTER (WHERE stat_class = 'STAT' AND stat_name = '{n}') AS {n}" for n in _HC_NAMES)}
      FROM c JOIN l USING (dbid, inst_id, snap_id) GROUP BY ALL),
v AS ({" UNION ALL ".join(
    f"SELECT dbid, inst_id, '{name}' AS check_name, CAST({_HC_VALUES[name]} AS DOUBLE) AS value, "
    f"CAST({limit} AS INTEGER) AS limit_pct, '{kind}' AS kind FROM w" for name, limit, kind in HEALTH_LIMITS)})
SELECT dbid, inst_id, check_name, value, limit_pct, kind,
       CASE WHEN kind = 'floor' THEN value >= limit_pct ELSE value <= limit_pct END AS passed
FROM v
"""


def redo_volume_by_period(spark: SparkSession, base_dir: str, grain: str = "hour",
                          start: str = "2025-06-02 00:00:00", end: str = "2025-06-16 00:00:00") -> DataFrame:
    """Redo volume per period and instance; periods without a change show NULL."""
    step = {"minute": "INTERVAL 1 MINUTE", "hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY"}[grain]
    c = _counters(spark, base_dir)
    inst = c.select("dbid", "inst_id").distinct()
    last = ts_lit(end) - F.expr("INTERVAL 1 MICROSECOND")
    spine = inst.select("dbid", "inst_id",
                        F.explode(F.sequence(ts_lit(start), last, F.expr(step))).alias("period_start"))
    d = C.counter_deltas(c.where((F.col("scope") == "INSTANCE") & (F.col("stat_name") == "redo_bytes")))
    d = d.where(F.col("delta").isNotNull() & (F.col("snap_time") >= ts_lit(start)) & (F.col("snap_time") < ts_lit(end)))
    per = d.groupBy("dbid", "inst_id", F.date_trunc(grain, "snap_time").cast("timestamp_ntz").alias("period_start")) \
        .agg(F.sum("delta").alias("redo_bytes"))
    return spine.join(per, ["dbid", "inst_id", "period_start"], "left").select(
        "dbid", "inst_id", "period_start", "redo_bytes")


REDO_VOLUME_BY_PERIOD_SQL = f"""
WITH c AS ({_DEDUP}), i AS (SELECT DISTINCT dbid, inst_id FROM c),
sp AS (SELECT dbid, inst_id, generate_series AS period_start FROM i,
       generate_series(TIMESTAMP '2025-06-02 00:00:00', TIMESTAMP '2025-06-15 23:00:00', INTERVAL 1 HOUR)),
c2 AS (SELECT * FROM c WHERE scope = 'INSTANCE' AND stat_name = 'redo_bytes'),
d0 AS (SELECT *, CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END AS delta
       FROM (SELECT *, lag(value) OVER (PARTITION BY {_KEY} ORDER BY snap_time, snap_id) AS prev FROM c2)),
per AS (SELECT dbid, inst_id, date_trunc('hour', snap_time) AS period_start, sum(delta) AS redo_bytes
        FROM d0 WHERE delta IS NOT NULL AND snap_time >= TIMESTAMP '2025-06-02 00:00:00'
          AND snap_time < TIMESTAMP '2025-06-16 00:00:00' GROUP BY ALL)
SELECT sp.dbid, sp.inst_id, sp.period_start, per.redo_bytes FROM sp LEFT JOIN per USING (dbid, inst_id, period_start)
"""


def counter_wait_drilldown(spark: SparkSession, base_dir: str, counter: str = "physical_reads") -> DataFrame:
    """Instances where a session counter moved: its rate, and wait rates of only the moving sessions."""
    diff = C.snapshot_pair(_counters(spark, base_dir).where(F.col("scope") == "SESSION"), BEGIN_SNAP, END_SNAP)
    diff = diff.where(F.col("delta") != 0)
    moving = diff.where((F.col("stat_class") == "STAT") & (F.col("stat_name") == counter) & (F.col("delta") > 0))
    crow = moving.groupBy("dbid", "inst_id").agg(
        (F.sum("delta") / F.avg("interval_s")).alias("rate")).select(
        "dbid", "inst_id", F.lit("counter").alias("row_type"), F.lit(counter).alias("name"), "rate")
    waits = (diff.where(F.col("stat_class") == "WAIT_US")
             .join(moving.select(*C.SESSION_KEY), C.SESSION_KEY, "left_semi")
             .groupBy("dbid", "inst_id", F.col("stat_name").alias("name"))
             .agg(F.sum(F.col("delta") / F.col("interval_s")).alias("rate"))
             .select("dbid", "inst_id", F.lit("wait").alias("row_type"), "name", "rate"))
    return crow.unionByName(waits)


COUNTER_WAIT_DRILLDOWN_SQL = f"""
WITH c AS (SELECT * FROM ({_DEDUP}) WHERE scope = 'SESSION'), {_SQL_PAIR},
q AS (SELECT * FROM p WHERE delta <> 0),
m AS (SELECT * FROM q WHERE stat_class = 'STAT' AND stat_name = 'physical_reads' AND delta > 0)
SELECT dbid, inst_id, 'counter' AS row_type, 'physical_reads' AS name, sum(delta) / avg(interval_s) AS rate
FROM m GROUP BY dbid, inst_id
UNION ALL
SELECT dbid, inst_id, 'wait', stat_name, sum(delta / interval_s)
FROM q WHERE stat_class = 'WAIT_US' AND EXISTS (SELECT 1 FROM m WHERE m.dbid = q.dbid AND m.inst_id = q.inst_id
        AND m.sid IS NOT DISTINCT FROM q.sid AND m.serial IS NOT DISTINCT FROM q.serial)
GROUP BY dbid, inst_id, stat_name
"""


def hit_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buffer hit percent per session and latch hit percent per instance between two snapshots."""
    pairs = C.snapshot_pair(_counters(spark, base_dir), BEGIN_SNAP, END_SNAP)
    sp = pairs.where(F.col("scope") == "SESSION")
    sessions = sp.select(*C.SESSION_KEY).distinct()
    sw = sessions.join(C.wide_deltas(sp, ["physical_reads", "logical_reads"], C.SESSION_KEY), C.SESSION_KEY,
                       "left").fillna(0, subset=["physical_reads", "logical_reads"])
    srows = sw.where(F.col("logical_reads") != 0).select(
        "dbid", "inst_id", F.lit("session").alias("kind"), "sid", "serial",
        (F.lit(100.0) * (F.lit(1.0) - F.col("physical_reads") / F.col("logical_reads"))).alias("hit_pct"))
    ip = pairs.where(F.col("scope") == "INSTANCE")
    inst = ip.select("dbid", "inst_id").distinct()
    iw = inst.join(C.wide_deltas(ip, ["latch_misses", "latch_gets"], ["dbid", "inst_id"]), ["dbid", "inst_id"],
                   "left").fillna(0, subset=["latch_misses", "latch_gets"])
    lrows = iw.select(
        "dbid", "inst_id", F.lit("latch").alias("kind"), F.lit(None).cast("int").alias("sid"),
        F.lit(None).cast("int").alias("serial"),
        F.when(F.col("latch_gets") == 0, F.lit(100.0)).otherwise(
            F.lit(100.0) * (F.lit(1.0) - F.col("latch_misses") / F.col("latch_gets"))).alias("hit_pct"))
    return srows.unionByName(lrows)


HIT_RATIOS_SQL = f"""
WITH c AS ({_DEDUP}), {_SQL_PAIR},
s AS (SELECT dbid, inst_id, sid, serial,
             coalesce(sum(delta) FILTER (WHERE stat_class = 'STAT' AND stat_name = 'physical_reads'), 0) AS pr,
             coalesce(sum(delta) FILTER (WHERE stat_class = 'STAT' AND stat_name = 'logical_reads'), 0) AS lr
      FROM p WHERE scope = 'SESSION' GROUP BY ALL),
l AS (SELECT dbid, inst_id,
             coalesce(sum(delta) FILTER (WHERE stat_class = 'STAT' AND stat_name = 'latch_misses'), 0) AS lm,
             coalesce(sum(delta) FILTER (WHERE stat_class = 'STAT' AND stat_name = 'latch_gets'), 0) AS lg
      FROM p WHERE scope = 'INSTANCE' GROUP BY ALL)
SELECT dbid, inst_id, 'session' AS kind, sid, serial, 100.0 * (1.0 - pr / lr) AS hit_pct FROM s WHERE lr <> 0
UNION ALL
SELECT dbid, inst_id, 'latch', NULL, NULL, CASE WHEN lg = 0 THEN 100.0 ELSE 100.0 * (1.0 - lm / lg) END FROM l
"""


def peak_interval_rate(spark: SparkSession, base_dir: str, counter: str = "redo_bytes") -> DataFrame:
    """Highest per-second rate of a counter over snapshot intervals of unequal length."""
    c = _counters(spark, base_dir).where((F.col("scope") == "INSTANCE") & (F.col("stat_name") == counter))
    d = C.counter_deltas(c).where(F.col("delta").isNotNull())
    d = d.withColumn("_rate", F.col("delta") / seconds_between("prev_time", "snap_time"))
    g = d.groupBy("dbid", "inst_id").agg(
        F.max("_rate").alias("peak_per_s"),
        F.max(F.struct(F.col("_rate"), (-F.col("snap_id")).alias("_neg"))).alias("_best"),
        F.count("_rate").alias("intervals"))
    return g.select("dbid", "inst_id", "peak_per_s", (-F.col("_best._neg")).alias("peak_snap_id"), "intervals")


PEAK_INTERVAL_RATE_SQL = f"""
WITH c AS (SELECT * FROM ({_DEDUP}) WHERE scope = 'INSTANCE' AND stat_name = 'redo_bytes'), {_SQL_DELTAS},
r AS (SELECT *, delta / (date_diff('microsecond', prev_time, snap_time) / 1e6) AS rate FROM d WHERE delta IS NOT NULL)
SELECT dbid, inst_id, max(rate) AS peak_per_s, arg_max(snap_id, (rate, -snap_id)) AS peak_snap_id,
       count(rate) AS intervals
FROM r GROUP BY dbid, inst_id
"""


#: Per-second metrics compared across concurrency levels: output prefix and instance counter.
LOAD_METRICS = [("executions", "execute_count"), ("commits", "user_commits"), ("physical_reads", "physical_reads")]


def metrics_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instance and concurrency level: each metric's highest per-second rate and its change from the
    next lower level.

    The concurrency level of a snapshot is the number of sessions with
    counter rows in it; metrics are instance counter deltas per second since
    the instance's previous snapshot.
    """
    c = _counters(spark, base_dir)
    level = (c.where(F.col("scope") == "SESSION").groupBy("dbid", "inst_id", "snap_id")
             .agg(F.count_distinct("sid", "serial").alias("level")))
    inst = c.where(F.col("scope") == "INSTANCE")
    d = C.counter_deltas(inst.where(F.col("stat_name").isin(*[n for _, n in LOAD_METRICS])))
    snaps = _instance_snapshots(inst).where(F.col("_prev_snap_time").isNotNull())
    el = seconds_between("_prev_snap_time", "snap_time")
    rates = (d.groupBy("dbid", "inst_id", "snap_id").agg(
        *[F.sum(F.when(F.col("stat_name") == n, F.col("delta"))).alias(o) for o, n in LOAD_METRICS])
        .join(snaps, ["dbid", "inst_id", "snap_id"]).join(level, ["dbid", "inst_id", "snap_id"])
        .select("dbid", "inst_id", "level", *[(F.col(o) / el).alias(o) for o, _ in LOAD_METRICS]))
    g = rates.groupBy("dbid", "inst_id", "level").agg(
        F.count(F.lit(1)).alias("snapshots"), *[F.max(o).alias(f"{o}_max") for o, _ in LOAD_METRICS])
    w = Window.partitionBy("dbid", "inst_id").orderBy("level")
    return g.select("dbid", "inst_id", F.col("level").cast("long").alias("level"), "snapshots",
                    *[x for o, _ in LOAD_METRICS for x in (
                        F.col(f"{o}_max"), (F.col(f"{o}_max") - F.lag(f"{o}_max").over(w)).alias(f"{o}_change"))])


METRICS_BY_LOAD_SQL = f"""
WITH c AS ({_DEDUP}),
lv AS (SELECT dbid, inst_id, snap_id, count(DISTINCT (sid, serial)) AS level FROM c WHERE scope = 'SESSION' GROUP BY ALL),
i AS (SELECT * FROM c WHERE scope = 'INSTANCE'),
sn AS (SELECT dbid, inst_id, snap_id, min(snap_time) AS snap_time FROM i GROUP BY ALL),
sp AS (SELECT *, lag(snap_time) OVER (PARTITION BY dbid, inst_id ORDER BY snap_time, snap_id) AS prev_time FROM sn),
d0 AS (SELECT *, lag(value) OVER (PARTITION BY {_KEY} ORDER BY snap_time, snap_id) AS prev FROM i
       WHERE stat_name IN ('execute_count', 'user_commits', 'physical_reads')),
d AS (SELECT *, CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END AS delta FROM d0),
w AS (SELECT dbid, inst_id, snap_id, sum(delta) FILTER (WHERE stat_name = 'execute_count') AS executions,
             sum(delta) FILTER (WHERE stat_name = 'user_commits') AS commits,
             sum(delta) FILTER (WHERE stat_name = 'physical_reads') AS physical_reads FROM d GROUP BY ALL),
r AS (SELECT w.dbid, w.inst_id, lv.level, date_diff('microsecond', sp.prev_time, sp.snap_time) / 1e6 AS el,
             executions, commits, physical_reads
      FROM w JOIN sp USING (dbid, inst_id, snap_id) JOIN lv USING (dbid, inst_id, snap_id) WHERE sp.prev_time IS NOT NULL),
g AS (SELECT dbid, inst_id, level, count(*) AS snapshots, max(executions / el) AS executions_max,
             max(commits / el) AS commits_max, max(physical_reads / el) AS physical_reads_max FROM r GROUP BY ALL)
SELECT dbid, inst_id, level, snapshots,
       executions_max, executions_max - lag(executions_max) OVER w AS executions_change,
       commits_max, commits_max - lag(commits_max) OVER w AS commits_change,
       physical_reads_max, physical_reads_max - lag(physical_reads_max) OVER w AS physical_reads_change
FROM g WINDOW w AS (PARTITION BY dbid, inst_id ORDER BY level)
"""


def instance_restarts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every instance incarnation seen in the counters: its start, the previous start, how long the previous
    incarnation ran, and the snapshots that observed it."""
    c = _counters(spark, base_dir).where(F.col("scope") == "INSTANCE")
    inc = c.groupBy("dbid", "inst_id", "instance_startup").agg(
        F.min(F.struct("snap_time", "snap_id")).alias("_first"), F.count_distinct("snap_id").alias("snapshots"))
    w = Window.partitionBy("dbid", "inst_id").orderBy("instance_startup")
    prev = F.lag("instance_startup").over(w)
    return inc.select(
        "dbid", "inst_id", "instance_startup", prev.alias("previous_startup"),
        F.col("_first.snap_id").alias("first_snap_id"), F.col("_first.snap_time").alias("first_seen"), "snapshots",
        (seconds_between(prev, "instance_startup") / F.lit(86400.0)).alias("previous_uptime_days"))


INSTANCE_RESTARTS_SQL = f"""
WITH c AS (SELECT * FROM ({_DEDUP}) WHERE scope = 'INSTANCE'),
g AS (SELECT dbid, inst_id, instance_startup, arg_min(snap_id, (snap_time, snap_id)) AS first_snap_id,
             min(snap_time) AS first_seen, count(DISTINCT snap_id) AS snapshots FROM c GROUP BY ALL)
SELECT dbid, inst_id, instance_startup,
       lag(instance_startup) OVER w AS previous_startup, first_snap_id, first_seen, snapshots,
       date_diff('microsecond', lag(instance_startup) OVER w, instance_startup) / 1e6 / 86400.0 AS previous_uptime_days
FROM g WINDOW w AS (PARTITION BY dbid, inst_id ORDER BY instance_startup)
"""


def session_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instance and hour: sessions that logged on, and sessions with counter rows in that hour's snapshots.

    A session is (sid, serial, logon time); logons come from the logon time
    the counters carry, so sessions that skip snapshots are still counted once.
    """
    c = _counters(spark, base_dir).where(F.col("scope") == "SESSION")
    sessions = c.select("dbid", "inst_id", "sid", "serial", "logon_time").distinct()
    logons = (sessions.where(F.col("logon_time").isNotNull())
              .groupBy("dbid", "inst_id", F.date_trunc("hour", "logon_time").cast("timestamp_ntz").alias("hour"))
              .agg(F.count(F.lit(1)).alias("logons")))
    seen = (c.groupBy("dbid", "inst_id", F.date_trunc("hour", "snap_time").cast("timestamp_ntz").alias("hour"))
            .agg(F.count_distinct("sid", "serial", "logon_time").alias("active_sessions")))
    out = logons.join(seen, ["dbid", "inst_id", "hour"], "full")
    return out.select("dbid", "inst_id", "hour", F.coalesce("logons", F.lit(0)).alias("logons"),
                      F.coalesce("active_sessions", F.lit(0)).alias("active_sessions"))


SESSION_CHURN_SQL = f"""
WITH c AS (SELECT * FROM ({_DEDUP}) WHERE scope = 'SESSION'),
l AS (SELECT dbid, inst_id, date_trunc('hour', logon_time) AS hour, count(*) AS logons
      FROM (SELECT DISTINCT dbid, inst_id, sid, serial, logon_time FROM c WHERE logon_time IS NOT NULL) GROUP BY ALL),
s AS (SELECT dbid, inst_id, date_trunc('hour', snap_time) AS hour,
             count(DISTINCT (sid, serial, logon_time)) FILTER (WHERE sid IS NOT NULL AND serial IS NOT NULL
                                                               AND logon_time IS NOT NULL) AS active_sessions
      FROM c GROUP BY ALL)
SELECT coalesce(l.dbid, s.dbid) AS dbid, coalesce(l.inst_id, s.inst_id) AS inst_id, coalesce(l.hour, s.hour) AS hour,
       coalesce(logons, 0) AS logons, coalesce(active_sessions, 0) AS active_sessions
FROM l FULL JOIN s ON l.dbid = s.dbid AND l.inst_id = s.inst_id AND l.hour = s.hour
"""


def session_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per instance and program: how many, how many without a logoff, and their lifetimes in seconds.

    Equal lifetimes are counted first; the median is then read off the running count, so no group is held in memory.  Whole
    microseconds are added up, so that the order of the rows has no effect.
    """
    group = ["dbid", "inst_id", "program"]
    life = F.unix_micros(F.col("logoff_time").cast("timestamp")) - F.unix_micros(F.col("logon_time").cast("timestamp"))
    counted = read_distinct(spark, base_dir, "session_logons").groupBy(*group, life.alias("life")).agg(F.count("*").alias("n"))
    own = Window.partitionBy(*group)
    closed = F.when(F.col("life").isNotNull(), F.col("n"))
    placed = counted.withColumn("upto", F.sum(closed).over(own.orderBy("life").rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "ended", F.sum(closed).over(own))
    holds = lambda place: (F.col("life").isNotNull()) & (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)
    middle = [F.max(F.when(holds(p), F.col("life"))) for p in (F.floor((F.col("ended") + 1) / 2), F.floor(F.col("ended") / 2) + 1)]
    return placed.groupBy(*group).agg(
        F.sum("n").alias("sessions"), F.coalesce(F.sum(F.when(F.col("life").isNull(), F.col("n"))), F.lit(0)).alias("open_sessions"),
        (F.min("life") / 1e6).alias("min_s"), (F.sum(F.col("life") * F.col("n")) / F.max("ended") / 1e6).alias("mean_s"),
        ((middle[0] + middle[1]) / 2e6).alias("median_s"), (F.max("life") / 1e6).alias("max_s"))


SESSION_LIFETIMES_SQL = """
WITH s AS (SELECT *, epoch_us(logoff_time) - epoch_us(logon_time) AS life FROM (SELECT DISTINCT * FROM session_logons))
SELECT dbid, inst_id, program, count(*) AS sessions, count(*) FILTER (WHERE life IS NULL) AS open_sessions,
       min(life) / 1e6 AS min_s, sum(life) / count(life) / 1e6 AS mean_s, median(life) / 1e6 AS median_s, max(life) / 1e6 AS max_s
FROM s GROUP BY dbid, inst_id, program
"""
