"""Registered reports over the session samples, with their reference SQL.

Each function takes ``(spark, base_dir)``, reads the stored tables under
``base_dir`` and returns the report as a DataFrame.  The ``*_SQL``
constants state the same result in plain SQL over the stored tables; the
test suite runs them with DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import activity as A
from fleetscope.sources.tables import read_distinct, read_table

WINDOW_START = "2025-06-02 00:00:00"
WINDOW_END = "2025-06-16 00:00:00"


def samples(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """The samples without repeated deliveries, reading only ``columns`` (and the sample key) when given."""
    return read_distinct(spark, base_dir, "activity_samples", columns)


def activity_top_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 (statement, event) groups by sampled time over the two-week window."""
    columns = [
        "sample_time", "sql_id", "event", "session_state", "sql_exec_start", "sql_exec_id"
    ]
    return A.activity_top(samples(spark, base_dir, columns), start=WINDOW_START, end=WINDOW_END)


ACTIVITY_TOP_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples
           WHERE sample_time BETWEEN TIMESTAMP '2025-06-02 00:00:00' AND TIMESTAMP '2025-06-16 00:00:00'),
g AS (SELECT sql_id, coalesce(event, session_state) AS event_label, count(*) AS samples,
             min(sample_time) AS first_seen, max(sample_time) AS last_seen,
             count(DISTINCT (sql_exec_start, sql_exec_id))
               FILTER (WHERE sql_exec_start IS NOT NULL AND sql_exec_id IS NOT NULL) AS dist_execs
      FROM s GROUP BY ALL),
t AS (SELECT sum(samples) AS total FROM g)
SELECT sql_id, event_label, samples, samples * 10 AS seconds,
       CAST((samples * 10 * 20 + 1209600) // (2 * 1209600) AS DOUBLE) / 10 AS aas,
       CAST((samples * 200 + total) // (2 * total) AS INTEGER) AS pct,
       first_seen, last_seen, dist_execs
FROM g, t
ORDER BY samples DESC, sql_id ASC NULLS LAST, event_label ASC NULLS LAST
LIMIT 20
"""


def activity_by_wait_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds, share and per-class sample counts per database and statement."""
    return A.activity_by_wait_class(samples(spark, base_dir, ['sql_id', 'wait_class']))


_CLASS_FILTERS = ",\n".join(
    f"count(*) FILTER (WHERE wait_class = '{name}') AS {out}" for out, name in A.WAIT_CLASS_COLUMNS)

ACTIVITY_BY_WAIT_CLASS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM activity_samples),
g AS (SELECT dbid, sql_id, count(*) AS n, count(*) FILTER (WHERE wait_class IS NULL) AS cpu,
             {_CLASS_FILTERS}
      FROM s GROUP BY dbid, sql_id),
t AS (SELECT sum(n) AS total FROM g)
SELECT dbid, sql_id, n * 10 AS seconds,
       CAST((n * 2000 + total) // (2 * total) AS DOUBLE) / 10 AS pct,
       cpu, {", ".join(out for out, _ in A.WAIT_CLASS_COLUMNS)}
FROM g, t
"""


def activity_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly seconds, AAS and executions per statement and plan."""
    columns = [
        "sample_time", "sql_id", "sql_plan_hash_value", "sql_exec_start", "sql_exec_id"
    ]
    return A.activity_timeline(samples(spark, base_dir, columns), grain="hour")


ACTIVITY_TIMELINE_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples WHERE sql_id IS NOT NULL)
SELECT dbid, sql_id, sql_plan_hash_value, date_trunc('hour', sample_time) AS bucket_start,
       count(*) * 10 AS seconds,
       CAST((count(*) * 10 * 200 + 3600) // 7200 AS DOUBLE) / 100 AS aas,
       count(DISTINCT (sql_exec_start, sql_exec_id))
         FILTER (WHERE sql_exec_start IS NOT NULL AND sql_exec_id IS NOT NULL) AS execs
FROM s GROUP BY dbid, sql_id, sql_plan_hash_value, date_trunc('hour', sample_time)
"""


def activity_by_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Database time per combination of execution phase flags."""
    return A.activity_by_phase(samples(spark, base_dir, A.PHASE_FLAGS), mode="combination")


_PHASE_LIST = ", ".join(f"CASE WHEN {f} THEN '{f[3:]}' END" for f in A.PHASE_FLAGS)

ACTIVITY_BY_PHASE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM activity_samples),
p AS (SELECT dbid, coalesce(nullif(concat_ws(', ', {_PHASE_LIST}), ''), 'none') AS phases FROM s),
g AS (SELECT dbid, phases, count(*) AS samples FROM p GROUP BY dbid, phases)
SELECT dbid, phases, samples, samples * 10 AS seconds,
       CAST((samples * 2000 + sum(samples) OVER (PARTITION BY dbid))
            // (2 * sum(samples) OVER (PARTITION BY dbid)) AS DOUBLE) / 10 AS pct
FROM g
"""


def activity_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven top-10 lists for the smallest database over the two-week window."""
    columns = [
        "sample_time", "sql_id", "event", "session_state", "user_id", "module", "program", "current_obj"
    ]
    # The one value is looked up first, so that the filter reaches the scan and only its rows are searched for copies.
    first_db = read_table(spark, base_dir, "activity_samples").agg(F.min("dbid")).first()[0]
    return A.activity_profiles(samples(spark, base_dir, columns).where(F.col("dbid") == F.lit(first_db)), start=WINDOW_START, end=WINDOW_END)


_PROFILE_UNION = "\nUNION ALL\n".join(
    "SELECT '{name}' AS grouping, concat_ws(' | ', {vals}) AS value FROM s".format(
        name=", ".join(cols), vals=", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols))
    for cols in A.PROFILE_GROUPINGS)

ACTIVITY_PROFILES_SQL = f"""
WITH s0 AS (SELECT DISTINCT * FROM activity_samples
            WHERE sample_time BETWEEN TIMESTAMP '2025-06-02 00:00:00' AND TIMESTAMP '2025-06-16 00:00:00'
              AND dbid = (SELECT min(dbid) FROM activity_samples)),
s AS (SELECT *, coalesce(event, session_state) AS event_label FROM s0),
u AS ({_PROFILE_UNION}),
g AS (SELECT grouping, value, count(*) AS samples FROM u GROUP BY grouping, value),
r AS (SELECT *, row_number() OVER (PARTITION BY grouping ORDER BY samples DESC, value ASC NULLS LAST) AS rnk FROM g)
SELECT grouping, CAST(rnk AS INTEGER) AS rank, value, samples,
       CAST((samples * 200 + 120960) // 241920 AS DOUBLE) / 100 AS aas
FROM r WHERE rnk <= 10
"""


def resource_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Database and CPU load, I/O rates and peak memory per instance and statement."""
    columns = [
        "sql_id", "sample_time", "delta_time_us", "delta_db_time_us", "delta_cpu_time_us",
        "delta_read_io_requests", "delta_write_io_requests", "delta_read_io_bytes", "pga_allocated",
        "temp_space_allocated"
    ]
    return A.activity_resource_rates(samples(spark, base_dir, columns))


RESOURCE_RATES_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples),
t AS (SELECT count(*) AS ticks FROM (SELECT DISTINCT dbid, inst_id, sample_id FROM s)),
g AS (SELECT dbid, inst_id, sql_id,
             sum(coalesce(CASE WHEN delta_time_us > 0 THEN CAST(delta_db_time_us AS DOUBLE) / delta_time_us END, 0)) AS db,
             sum(coalesce(CASE WHEN delta_time_us > 0 THEN CAST(delta_cpu_time_us AS DOUBLE) / delta_time_us END, 0)) AS cpu,
             greatest(date_diff('microsecond', min(sample_time), max(sample_time)) / 1e6, 1.0) AS span_s,
             sum(delta_read_io_requests) AS rreq, sum(delta_write_io_requests) AS wreq,
             sum(delta_read_io_bytes) AS rbytes, max(pga_allocated) AS max_pga,
             max(temp_space_allocated) AS max_temp
      FROM s GROUP BY dbid, inst_id, sql_id)
SELECT dbid, inst_id, sql_id, 100.0 * db / ticks AS db_pct, 100.0 * cpu / ticks AS cpu_pct, span_s,
       rreq / span_s AS read_iops, wreq / span_s AS write_iops, rbytes / 1e6 / span_s AS read_mbps,
       max_pga, max_temp
FROM g, t WHERE 100.0 * db / ticks >= 0
"""


def latest_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions active in each instance's newest sampled tick."""
    columns = [
        "sample_time", "session_serial", "sql_id", "event", "session_state", "sql_exec_start",
        "delta_time_us", "delta_read_io_requests", "delta_read_io_bytes"
    ]
    return A.latest_activity(samples(spark, base_dir, columns))


LATEST_ACTIVITY_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples),
n AS (SELECT dbid, inst_id, max(sample_id) AS sample_id FROM s GROUP BY dbid, inst_id)
SELECT s.dbid, s.inst_id, s.sample_id, sample_time, session_id, session_serial, sql_id,
       coalesce(event, session_state) AS event_label,
       date_diff('microsecond', sql_exec_start, sample_time) / 1e6 AS exec_age_s,
       CASE WHEN delta_time_us <> 0 THEN delta_read_io_requests / (delta_time_us / 1e6) END AS read_iops,
       CASE WHEN delta_time_us <> 0 THEN delta_read_io_bytes / 1e6 / (delta_time_us / 1e6) END AS read_mbps
FROM s JOIN n USING (dbid, inst_id, sample_id)
"""


def memory_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten ticks with the most session memory."""
    return A.memory_peaks(samples(spark, base_dir, ['sample_time', 'pga_allocated', 'temp_space_allocated']))


MEMORY_PEAKS_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples)
SELECT dbid, inst_id, sample_id, min(sample_time) AS sample_time, count(*) AS sessions,
       sum(pga_allocated) AS pga_bytes, sum(temp_space_allocated) AS temp_bytes
FROM s GROUP BY dbid, inst_id, sample_id
ORDER BY pga_bytes DESC, dbid, inst_id, sample_id LIMIT 10
"""


def sampling_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap between consecutive sampled ticks of every instance."""
    return A.sampling_drift(samples(spark, base_dir, ['sample_time']))


SAMPLING_DRIFT_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples),
t AS (SELECT dbid, inst_id, sample_id, min(sample_time) AS sample_time FROM s GROUP BY dbid, inst_id, sample_id),
l AS (SELECT *, lag(sample_id) OVER w AS prev_sample_id, lag(sample_time) OVER w AS prev_time
      FROM t WINDOW w AS (PARTITION BY dbid, inst_id ORDER BY sample_id))
SELECT dbid, inst_id, sample_id, sample_time, prev_sample_id,
       date_diff('microsecond', prev_time, sample_time) / 1e6 AS gap_s,
       sample_id - prev_sample_id - 1 AS missed
FROM l WHERE prev_sample_id IS NOT NULL
"""


def block_rereads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects whose blocks were read in more than one sample."""
    columns = [
        "session_state", "wait_class", "current_file", "current_block", "current_obj"
    ]
    return A.block_rereads(samples(spark, base_dir, columns), read_table(spark, base_dir, "extents"))


BLOCK_REREADS_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples),
r AS (SELECT * FROM s WHERE session_state = 'WAITING' AND wait_class = 'User I/O' AND current_block > 0),
b AS (SELECT dbid, current_file, current_block FROM r GROUP BY ALL HAVING count(*) > 1),
g AS (SELECT r.dbid, r.current_obj, count(DISTINCT (r.current_file, r.current_block)) AS blocks, count(*) AS samples
      FROM r JOIN b USING (dbid, current_file, current_block) GROUP BY r.dbid, r.current_obj),
e AS (SELECT dbid, object_id, min((owner, segment_name)) AS p FROM extents GROUP BY dbid, object_id)
SELECT g.dbid, g.current_obj, e.p[1] AS owner, e.p[2] AS segment_name, blocks, samples
FROM g LEFT JOIN e ON e.dbid = g.dbid AND e.object_id = g.current_obj
"""


def occupancy_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick share, total time and wait episodes per event and instance."""
    return A.occupancy_profile(samples(spark, base_dir, ['event', 'session_serial']))


OCCUPANCY_PROFILE_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples),
i AS (SELECT dbid, inst_id, count(DISTINCT sample_id) AS inst_ticks FROM s GROUP BY dbid, inst_id),
e AS (SELECT * FROM s WHERE event IS NOT NULL),
ep AS (SELECT dbid, inst_id, event, count(*) AS episodes FROM e
       WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.dbid = e.dbid AND p.inst_id = e.inst_id AND p.event = e.event
                         AND p.session_id = e.session_id AND p.session_serial = e.session_serial
                         AND p.sample_id = e.sample_id - 1)
       GROUP BY dbid, inst_id, event),
g AS (SELECT dbid, inst_id, event, count(*) AS samples, count(DISTINCT sample_id) AS ticks FROM e GROUP BY ALL)
SELECT g.dbid, g.inst_id, g.event, samples, ticks, ticks / inst_ticks AS share,
       CAST(inst_ticks * 10 AS DOUBLE) * (ticks / inst_ticks) AS total_s, episodes,
       samples * 10 / episodes AS mean_episode_s
FROM g JOIN i USING (dbid, inst_id) JOIN ep USING (dbid, inst_id, event)
"""


def top_statements_with_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five busiest statements per database, each with its five busiest sessions."""
    return A.top_k_with_members(samples(spark, base_dir, ['sql_id']), k=5, m=5)


TOP_STATEMENTS_WITH_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples WHERE sql_id IS NOT NULL),
st AS (SELECT dbid, sql_id, count(*) AS sql_samples FROM s GROUP BY ALL),
sr AS (SELECT *, row_number() OVER (PARTITION BY dbid ORDER BY sql_samples DESC, sql_id) AS sql_rank FROM st),
se AS (SELECT dbid, sql_id, inst_id, session_id, count(*) AS session_samples FROM s GROUP BY ALL),
ser AS (SELECT *, row_number() OVER (PARTITION BY dbid, sql_id ORDER BY session_samples DESC, inst_id, session_id)
          AS session_rank FROM se)
SELECT sr.dbid, CAST(sql_rank AS INTEGER) AS sql_rank, CAST(session_rank AS INTEGER) AS session_rank, sr.sql_id,
       sql_samples, inst_id, session_id, session_samples
FROM sr JOIN ser USING (dbid, sql_id) WHERE sql_rank <= 5 AND session_rank <= 5
"""


def active_session_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled sessions doing real work, CPU rows labelled."""
    columns = [
        "wait_class", "session_state", "event", "p1", "p2", "p3", "sql_id", "time_waited_us"
    ]
    return A.active_sessions(samples(spark, base_dir, columns))


ACTIVE_SESSION_FILTER_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples)
SELECT dbid, inst_id, sample_id, session_id,
       CASE WHEN session_state = 'ON CPU' THEN 'ON CPU' ELSE event END AS state_label,
       CASE WHEN session_state = 'ON CPU' THEN NULL ELSE event END AS event,
       CASE WHEN session_state = 'ON CPU' THEN NULL ELSE p1 END AS p1,
       CASE WHEN session_state = 'ON CPU' THEN NULL ELSE p2 END AS p2,
       CASE WHEN session_state = 'ON CPU' THEN NULL ELSE p3 END AS p3,
       sql_id, time_waited_us
FROM s WHERE wait_class IS DISTINCT FROM 'Idle'
"""


def program_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled activity per program family."""
    return A.program_families(samples(spark, base_dir, ['program', 'session_type']))


PROGRAM_FAMILIES_SQL = r"""
WITH s AS (SELECT DISTINCT * FROM activity_samples),
f AS (SELECT dbid, program,
        CASE WHEN program IS NULL THEN NULL ELSE translate(
          CASE WHEN session_type = 'BACKGROUND' OR regexp_matches(program, '\((P|J)[0-9]+\)')
               THEN CASE WHEN strpos(program, '(') > 0 THEN substr(program, strpos(program, '(')) ELSE program END
               WHEN regexp_matches(program, '@.*\(')
               THEN '(' || regexp_extract(program, '^(.*)@.*\(', 1) || ')'
               ELSE '(' || program || ')' END,
          '0123456789', 'nnnnnnnnnn') END AS family
      FROM s)
SELECT dbid, family, count(*) AS samples, count(DISTINCT program) AS programs FROM f GROUP BY dbid, family
"""


def statement_bottlenecks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events over a tenth of the samples of the 14 busiest statement ranks, with their hottest object."""
    return A.statement_bottlenecks(samples(spark, base_dir, ['sql_id', 'event', 'current_obj']))


STATEMENT_BOTTLENECKS_SQL = """
WITH s AS (SELECT *, coalesce(event, 'ON CPU') AS event_label FROM (SELECT DISTINCT * FROM activity_samples)
           WHERE sql_id IS NOT NULL),
st AS (SELECT sql_id, count(*) AS stmt_samples FROM s GROUP BY sql_id),
sr AS (SELECT *, dense_rank() OVER (ORDER BY stmt_samples DESC) AS sql_rank FROM st),
ev AS (SELECT sql_id, event_label, count(*) AS event_samples FROM s GROUP BY ALL),
ot AS (SELECT sql_id, current_obj, count(*) AS obj_n FROM s WHERE current_obj > 1 GROUP BY ALL),
cand AS (SELECT DISTINCT s.sql_id, s.event_label, s.current_obj, ot.obj_n FROM s JOIN ot USING (sql_id, current_obj)),
best AS (SELECT sql_id, event_label, current_obj AS top_obj,
                row_number() OVER (PARTITION BY sql_id, event_label ORDER BY obj_n DESC, current_obj) AS rn FROM cand)
SELECT ev.sql_id, ev.event_label, CAST(sql_rank AS INTEGER) AS sql_rank, stmt_samples, event_samples,
       CAST(floor(100 * event_samples / stmt_samples) AS INTEGER) AS pct, best.top_obj
FROM ev JOIN sr USING (sql_id)
LEFT JOIN best ON best.sql_id = ev.sql_id AND best.event_label = ev.event_label AND best.rn = 1
WHERE sql_rank <= 14 AND event_samples * 100 > stmt_samples * 10
"""


def daily_top_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statement groups with at least one percent of foreground time."""
    columns = [
        "session_type", "sample_time", "sql_id", "sql_plan_hash_value", "top_level_sql_id",
        "session_state", "wait_class"
    ]
    history = read_distinct(spark, base_dir, "statement_history")
    return A.daily_top_statements(samples(spark, base_dir, columns), history)


DAILY_TOP_STATEMENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples WHERE session_type = 'FOREGROUND'),
g AS (SELECT dbid, CAST(sample_time AS DATE) AS day, sql_id, sql_plan_hash_value, top_level_sql_id,
             count(*) AS samples, count(*) FILTER (WHERE session_state = 'ON CPU') AS cpu_samples,
             count(*) FILTER (WHERE wait_class = 'User I/O') AS io_samples
      FROM s GROUP BY ALL),
h AS (SELECT dbid, CAST(begin_time AS DATE) AS day, sql_id, plan_hash_value AS sql_plan_hash_value,
             sum(elapsed_us_delta) AS ela, sum(executions_delta) AS ex
      FROM (SELECT DISTINCT * FROM statement_history) GROUP BY ALL),
w AS (SELECT *, samples / sum(samples) OVER (PARTITION BY dbid, day) AS share,
             count(*) OVER (PARTITION BY dbid, sql_id, sql_plan_hash_value, top_level_sql_id) AS days_seen FROM g)
SELECT w.dbid, w.day, w.sql_id, w.sql_plan_hash_value, top_level_sql_id, samples, cpu_samples, io_samples, share,
       days_seen, CASE WHEN ex > 0 THEN ela / ex END AS ela_us_per_exec
FROM w LEFT JOIN h ON h.dbid = w.dbid AND h.day = w.day AND h.sql_id = w.sql_id
                  AND h.sql_plan_hash_value = w.sql_plan_hash_value
WHERE share >= 0.01
"""


def partition_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per day of samples relative to the fullest day, empty days as zero."""
    return A.partition_skew_by_day(read_table(spark, base_dir, "activity_samples"))


PARTITION_SKEW_SQL = """
WITH d AS (SELECT CAST(generate_series AS DATE) AS day
           FROM generate_series(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-15', INTERVAL 1 DAY)),
c AS (SELECT CAST(sample_time AS DATE) AS day, count(*) AS n FROM activity_samples GROUP BY 1),
p AS (SELECT d.day, coalesce(c.n, 0) AS rows FROM d LEFT JOIN c USING (day)),
m AS (SELECT max(rows) AS mx FROM p)
SELECT day, rows, coalesce(CAST((rows * 200 + mx) // (2 * mx) AS DOUBLE) / 100, 0) AS rel FROM p, m
"""


def distinct_statements_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct statements, sessions and objects per database and day."""
    return A.distinct_per_day_approx(read_table(spark, base_dir, "activity_samples"))
