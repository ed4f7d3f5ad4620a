"""Latency and statement reports, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import graph as G
from fleetscope.operators import latency as L
from fleetscope.operators import statements as S
from fleetscope.sources.tables import read_distinct, read_table


def latency_histogram(spark: SparkSession, base_dir: str, weight: float = 1.0) -> DataFrame:
    """Sampled waits per event and power-of-two millisecond bucket, weighted by sampling probability."""
    cols = ["event", "session_state", "time_waited_us"]
    return L.latency_histogram(read_distinct(spark, base_dir, "activity_samples", cols), weight)


LATENCY_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples WHERE session_state = 'WAITING' AND time_waited_us > 0),
b AS (SELECT dbid, event,
             CASE WHEN (time_waited_us + 999) // 1000 <= 1 THEN 1
                  ELSE CAST(2 ** ceil(log2((time_waited_us + 999) // 1000)) AS BIGINT) END AS bucket_ms,
             greatest(1.0, 1e6 / time_waited_us) AS w FROM s),
g AS (SELECT dbid, event, bucket_ms, count(*) AS samples, sum(w) AS est_waits, bucket_ms * sum(w) AS est_time_ms
      FROM b GROUP BY dbid, event, bucket_ms)
SELECT *, 100.0 * est_time_ms / sum(est_time_ms) OVER (PARTITION BY dbid, event) AS pct_event_time FROM g
"""


def latency_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted sampled waits per power-of-two microsecond band."""
    cols = ["event", "session_state", "time_waited_us"]
    return L.latency_bands(read_distinct(spark, base_dir, "activity_samples", cols))


LATENCY_BANDS_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples WHERE session_state = 'WAITING'),
b AS (SELECT dbid, event, time_waited_us,
             CASE WHEN time_waited_us >= 1 THEN CAST(2 ** floor(log2(time_waited_us)) AS BIGINT) END AS lower_us FROM s),
g AS (SELECT dbid, event, lower_us, count(*) AS samples, avg(time_waited_us) AS avg_wait_us FROM b GROUP BY ALL)
SELECT *, 100.0 * samples / sum(samples) OVER (PARTITION BY dbid, event) AS pct_event,
       100.0 * samples / sum(samples) OVER (PARTITION BY dbid) AS pct_total FROM g
"""


def histogram_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waits and estimated milliseconds per second for every histogram bucket and snapshot."""
    return L.histogram_rates(read_distinct(spark, base_dir, "event_histograms"))


HISTOGRAM_RATES_SQL = """
WITH h AS (SELECT DISTINCT * FROM event_histograms),
d AS (SELECT *, lag(wait_count) OVER (PARTITION BY dbid, inst_id, event_name, bound_ms ORDER BY snap_time, snap_id) AS prev
      FROM h),
t AS (SELECT dbid, inst_id, snap_time, lag(snap_time) OVER (PARTITION BY dbid, inst_id ORDER BY snap_time) AS prev_time
      FROM (SELECT DISTINCT dbid, inst_id, snap_time FROM h)),
x AS (SELECT d.*, CASE WHEN prev IS NULL OR wait_count < prev THEN wait_count ELSE wait_count - prev END AS delta,
             date_diff('microsecond', prev_time, d.snap_time) / 1e6 AS el
      FROM d JOIN t USING (dbid, inst_id, snap_time))
SELECT dbid, inst_id, event_name, bound_ms, snap_id, snap_time, delta, delta / el AS waits_per_s,
       0.75 * bound_ms * (delta / el) AS ms_per_s FROM x
"""


def latency_heatmap(spark: SparkSession, base_dir: str, event_name: str = "data block single read",
                    bins: int = 11, columns: int = 90) -> DataFrame:
    """Heat map of one event's latency over time for the smallest database."""
    h = read_distinct(spark, base_dir, "event_histograms")
    first_db = h.agg(F.min("dbid").alias("dbid"))
    h = h.join(F.broadcast(first_db), "dbid").where(F.col("event_name") == event_name)
    return L.latency_heatmap(h, bins, columns)


LATENCY_HEATMAP_SQL = """
WITH h AS (SELECT DISTINCT * FROM event_histograms
           WHERE dbid = (SELECT min(dbid) FROM event_histograms) AND event_name = 'data block single read'),
per AS (SELECT snap_id, least(11, CAST(floor(log2(bound_ms)) AS INTEGER)) AS bucket, sum(wait_count) AS cnt,
               sum(wait_count * bound_ms * 0.75) AS est FROM h GROUP BY ALL),
sn AS (SELECT snap_id, max(snap_time) AS snap_time FROM h GROUP BY snap_id),
sp AS (SELECT snap_id, snap_time, lag(snap_id) OVER (ORDER BY snap_id) AS prev_snap,
              lag(snap_time) OVER (ORDER BY snap_id) AS prev_time,
              row_number() OVER (ORDER BY snap_id DESC) - 1 AS age FROM sn),
b AS (SELECT range AS bucket FROM range(12)),
iv AS (SELECT 90 - age AS col, b.bucket,
              CAST(ceil((coalesce(c.cnt, 0) - coalesce(p.cnt, 0))
                        / (date_diff('microsecond', prev_time, snap_time) / 1e6)) AS BIGINT) AS frequency,
              CAST(floor((coalesce(c.est, 0) - coalesce(p.est, 0))
                        / (date_diff('microsecond', prev_time, snap_time) / 1e6) + 0.5) AS BIGINT) AS intensity
       FROM sp CROSS JOIN b LEFT JOIN per c ON c.snap_id = sp.snap_id AND c.bucket = b.bucket
       LEFT JOIN per p ON p.snap_id = sp.prev_snap AND p.bucket = b.bucket
       WHERE prev_snap IS NOT NULL AND 90 - age >= 0),
g AS (SELECT CAST(cc.range AS INTEGER) AS col, CAST(bb.range AS INTEGER) AS bucket,
             coalesce(iv.frequency, 0) AS frequency, coalesce(iv.intensity, 0) AS intensity
      FROM range(91) cc CROSS JOIN range(12) bb LEFT JOIN iv ON iv.col = cc.range AND iv.bucket = bb.range),
m AS (SELECT max(frequency) AS mf, max(intensity) AS mi FROM g)
SELECT col, bucket, frequency, intensity,
       CAST(CASE WHEN frequency <= 0 OR mf <= 0 THEN 0 ELSE ceil(6.0 * frequency / mf) END AS INTEGER) AS level_f,
       CAST(CASE WHEN intensity <= 0 OR mi <= 0 THEN 0 ELSE ceil(6.0 * intensity / mi) END AS INTEGER) AS level_i,
       CASE WHEN frequency > 0 THEN intensity / frequency END AS mean_ms
FROM g, m
"""


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_distinct(spark, base_dir, "statement_history")


def statement_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement cost per execution and per second for intervals inside the two-week window."""
    return S.statement_rates(_history(spark, base_dir), "2025-06-02 00:00:00", "2025-06-16 00:00:00")


STATEMENT_RATES_SQL = """
WITH h AS (SELECT DISTINCT * FROM statement_history
           WHERE begin_time >= TIMESTAMP '2025-06-02 00:00:00' AND end_time <= TIMESTAMP '2025-06-16 00:00:00'),
x AS (SELECT *, date_diff('microsecond', begin_time, end_time) / 1e6 AS iv FROM h)
SELECT dbid, inst_id, snap_id, sql_id, plan_hash_value, iv AS interval_s, executions_delta AS executions,
       CASE WHEN executions_delta <> 0 THEN elapsed_us_delta / executions_delta END AS ela_us_per_exec,
       CASE WHEN executions_delta <> 0 THEN cpu_us_delta / executions_delta END AS cpu_us_per_exec,
       CASE WHEN executions_delta <> 0 THEN buffer_gets_delta / executions_delta END AS gets_per_exec,
       CASE WHEN executions_delta <> 0 THEN disk_reads_delta / executions_delta END AS reads_per_exec,
       CASE WHEN executions_delta <> 0 THEN rows_processed_delta / executions_delta END AS rows_per_exec,
       CASE WHEN iv <> 0 THEN executions_delta / iv END AS execs_per_s,
       CASE WHEN iv <> 0 THEN elapsed_us_delta / iv END AS ela_us_per_s,
       CASE WHEN iv <> 0 THEN buffer_gets_delta / iv END AS gets_per_s
FROM x
"""


def statement_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot, the statements at each of the top five dense ranks of four metrics."""
    return S.statement_leaderboard(_history(spark, base_dir), k=5)


STATEMENT_LEADERBOARD_SQL = """
WITH h AS (SELECT DISTINCT * FROM statement_history),
r AS (SELECT dbid, inst_id, snap_id, sql_id,
             dense_rank() OVER (PARTITION BY dbid, inst_id, snap_id ORDER BY buffer_gets_delta DESC) AS rg,
             dense_rank() OVER (PARTITION BY dbid, inst_id, snap_id ORDER BY cpu_us_delta DESC) AS rc,
             dense_rank() OVER (PARTITION BY dbid, inst_id, snap_id ORDER BY elapsed_us_delta DESC) AS re,
             dense_rank() OVER (PARTITION BY dbid, inst_id, snap_id ORDER BY executions_delta DESC) AS rx FROM h),
u AS (SELECT dbid, inst_id, snap_id, sql_id, 'g' AS m, rg AS rnk FROM r UNION ALL
      SELECT dbid, inst_id, snap_id, sql_id, 'c', rc FROM r UNION ALL
      SELECT dbid, inst_id, snap_id, sql_id, 'e', re FROM r UNION ALL
      SELECT dbid, inst_id, snap_id, sql_id, 'x', rx FROM r)
SELECT dbid, inst_id, snap_id, CAST(rnk AS INTEGER) AS rnk, max(sql_id) FILTER (WHERE m = 'g') AS gets_sql,
       max(sql_id) FILTER (WHERE m = 'c') AS cpu_sql, max(sql_id) FILTER (WHERE m = 'e') AS elapsed_sql,
       max(sql_id) FILTER (WHERE m = 'x') AS execs_sql
FROM u WHERE rnk <= 5 GROUP BY ALL
"""


def recurring_top_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each statement is in a snapshot's top five by gets, CPU or elapsed time."""
    return S.recurring_top_statements(_history(spark, base_dir), k=5)


RECURRING_TOP_STATEMENTS_SQL = """
WITH h AS (SELECT DISTINCT * FROM statement_history),
r AS (SELECT sql_id,
             dense_rank() OVER (PARTITION BY dbid, inst_id, snap_id ORDER BY buffer_gets_delta DESC) <= 5 AS g,
             dense_rank() OVER (PARTITION BY dbid, inst_id, snap_id ORDER BY cpu_us_delta DESC) <= 5 AS c,
             dense_rank() OVER (PARTITION BY dbid, inst_id, snap_id ORDER BY elapsed_us_delta DESC) <= 5 AS e FROM h)
SELECT sql_id, count(*) FILTER (WHERE g) AS top_gets, count(*) FILTER (WHERE c) AS top_cpu,
       count(*) FILTER (WHERE e) AS top_elapsed, count(*) FILTER (WHERE g OR c OR e) AS top_any
FROM r GROUP BY sql_id HAVING count(*) FILTER (WHERE g OR c OR e) > 0
"""


def plan_step_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled time per plan line and event, unsampled lines kept."""
    return S.plan_step_activity(read_distinct(spark, base_dir, "plan_lines"),
                                read_distinct(spark, base_dir, "activity_samples",
                                              ["sql_id", "sql_plan_hash_value", "sql_plan_line_id", "event"]))


PLAN_STEP_ACTIVITY_SQL = """
WITH p AS (SELECT DISTINCT * FROM plan_lines),
s AS (SELECT dbid, sql_id, sql_plan_hash_value AS plan_hash_value, coalesce(sql_plan_line_id, 1) AS line_id,
             coalesce(event, 'ON CPU') AS event_label FROM (SELECT DISTINCT * FROM activity_samples) a
      WHERE EXISTS (SELECT 1 FROM p WHERE p.dbid = a.dbid AND p.sql_id = a.sql_id
                    AND p.plan_hash_value = a.sql_plan_hash_value)),
per AS (SELECT dbid, sql_id, plan_hash_value, line_id, event_label, count(*) AS samples FROM s GROUP BY ALL),
tot AS (SELECT dbid, sql_id, plan_hash_value, sum(samples) AS t FROM per GROUP BY ALL)
SELECT p.dbid, p.sql_id, p.plan_hash_value, p.line_id, per.event_label, p.operation, p.options,
       coalesce(per.samples, 0) AS samples, coalesce(per.samples, 0) * 10 AS seconds,
       CASE WHEN tot.t IS NULL THEN NULL ELSE 100.0 * coalesce(per.samples, 0) / tot.t END AS pct
FROM p LEFT JOIN per USING (dbid, sql_id, plan_hash_value, line_id)
LEFT JOIN tot ON tot.dbid = p.dbid AND tot.sql_id = p.sql_id AND tot.plan_hash_value = p.plan_hash_value
"""


def plan_misestimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-count misestimates and rows per start of every recorded plan line."""
    return S.plan_misestimates(read_distinct(spark, base_dir, "plan_lines"))


PLAN_MISESTIMATES_SQL = """
SELECT dbid, sql_id, plan_hash_value, line_id, operation, est_rows, starts, actual_rows,
       CASE WHEN est_rows * starts <> 0 THEN CAST(round(1.0 - actual_rows / (est_rows * starts)) AS BIGINT) END
         AS misestimate,
       actual_rows / CASE WHEN starts = 0 THEN 1 ELSE starts END AS rows_per_start
FROM (SELECT DISTINCT * FROM plan_lines)
"""


def statement_duplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plans shared by more than 10 statements and statements with more than 4 plans."""
    return S.statement_duplication(_history(spark, base_dir))


STATEMENT_DUPLICATION_SQL = """
SELECT dbid, 'shared_plan' AS kind, CAST(plan_hash_value AS VARCHAR) AS name, count(DISTINCT sql_id) AS n
FROM statement_history GROUP BY dbid, plan_hash_value HAVING count(DISTINCT sql_id) > 10
UNION ALL
SELECT dbid, 'versions', sql_id, count(DISTINCT plan_hash_value) FROM statement_history
GROUP BY dbid, sql_id HAVING count(DISTINCT plan_hash_value) > 4
"""


def plan_tree_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level, path, leaf and cycle flags of every plan line reachable from a root."""
    return G.plan_tree_paths(read_distinct(spark, base_dir, "plan_lines"))


PLAN_TREE_PATHS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT dbid, sql_id, plan_hash_value, line_id, parent_id FROM plan_lines),
t AS (SELECT dbid, sql_id, plan_hash_value, line_id, 1 AS level, CAST(line_id AS VARCHAR) AS path,
             [line_id] AS visited FROM p WHERE parent_id IS NULL
      UNION ALL
      SELECT c.dbid, c.sql_id, c.plan_hash_value, c.line_id, t.level + 1, t.path || '/' || c.line_id,
             list_append(t.visited, c.line_id)
      FROM t JOIN p c ON c.dbid = t.dbid AND c.sql_id = t.sql_id AND c.plan_hash_value = t.plan_hash_value
                     AND c.parent_id = t.line_id
      WHERE NOT list_contains(t.visited, c.line_id))
SELECT dbid, sql_id, plan_hash_value, line_id, CAST(level AS INTEGER) AS level, path,
       NOT EXISTS (SELECT 1 FROM p c WHERE c.dbid = t.dbid AND c.sql_id = t.sql_id
                   AND c.plan_hash_value = t.plan_hash_value AND c.parent_id = t.line_id) AS is_leaf,
       EXISTS (SELECT 1 FROM p c WHERE c.dbid = t.dbid AND c.sql_id = t.sql_id
               AND c.plan_hash_value = t.plan_hash_value AND c.parent_id = t.line_id
               AND list_contains(t.visited, c.line_id)) AS cycle
FROM t
"""


def plans_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each plan's lines held as one ordered collection."""
    return S.plans_nested(read_distinct(spark, base_dir, "plan_lines"))


PLANS_NESTED_SQL = """
SELECT dbid, sql_id, plan_hash_value, CAST(count(*) AS INTEGER) AS n_lines,
       list({'line_id': line_id, 'parent_id': parent_id, 'operation': operation, 'options': options,
             'object_name': object_name} ORDER BY line_id) AS lines
FROM (SELECT DISTINCT * FROM plan_lines) GROUP BY dbid, sql_id, plan_hash_value
"""


def statement_text_search(spark: SparkSession, base_dir: str, needle: str = "balances") -> DataFrame:
    """Statement text lines containing a string, case ignored."""
    return S.text_search(S.statement_texts(read_table(spark, base_dir, "statement_history")), needle)


STATEMENT_TEXT_SEARCH_SQL = """
WITH t AS (SELECT DISTINCT dbid, sql_id, sql_text FROM statement_history WHERE sql_text IS NOT NULL),
l AS (SELECT dbid, sql_id, CAST(generate_subscripts(string_split(sql_text, chr(10)), 1) AS INTEGER) AS line_no,
             unnest(string_split(sql_text, chr(10))) AS line FROM t)
SELECT DISTINCT dbid, sql_id, line_no, line FROM l WHERE contains(lower(line), 'balances')
"""


def statement_modules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modules each statement ran under, in code-point order."""
    return S.statement_modules(read_table(spark, base_dir, "statement_history"))


STATEMENT_MODULES_SQL = """
SELECT dbid, sql_id, string_agg(DISTINCT module, ';' ORDER BY module) AS modules,
       CAST(count(DISTINCT module) AS INTEGER) AS n_modules
FROM statement_history GROUP BY dbid, sql_id
"""


def sql_text_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement texts split into space-separated tokens with positions."""
    return S.text_tokens(S.statement_texts(read_table(spark, base_dir, "statement_history")))


SQL_TEXT_TOKENS_SQL = """
WITH t AS (SELECT DISTINCT dbid, sql_id,
                  CASE WHEN suffix(sql_text, ' ') THEN sql_text[1:length(sql_text) - 1] ELSE sql_text END AS body
           FROM statement_history WHERE sql_text IS NOT NULL)
SELECT DISTINCT dbid, sql_id, CAST(generate_subscripts(string_split(body, ' '), 1) AS INTEGER) AS pos,
       unnest(string_split(body, ' ')) AS token
FROM t
"""
