"""Blocking chains, trees, range attribution and overlaps over the session samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import graph as G
from fleetscope.operators.activity import in_window
from fleetscope.operators.ranges import asof_bracket, interval_overlap_counts, point_in_range_join
from fleetscope.sources.tables import read_distinct, read_table

WINDOW_START = "2025-06-02 00:00:00"
WINDOW_END = "2025-06-16 00:00:00"


def _samples(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    return read_distinct(spark, base_dir, "activity_samples", columns)


#: Columns a blocking walk reads.
WALK_COLUMNS = ["sample_time", "event", "blocking_inst_id", "blocking_session"]


def wait_chain_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 30 wait chains over the two-week window, every sample a starting row."""
    s = in_window(_samples(spark, base_dir, WALK_COLUMNS), WINDOW_START, WINDOW_END)
    return G.wait_chains(s, period_s=10, span_s=1_209_600, k=30)


_WALK = """
n AS (SELECT dbid, sample_id, inst_id, session_id, {label} AS label, blocking_inst_id, blocking_session FROM s),
walk AS (
  SELECT dbid, sample_id, inst_id AS s_i, session_id AS s_s, 0 AS depth, [label] AS path,
         [inst_id || ':' || session_id] AS visited, inst_id AS cur_i, session_id AS cur_s,
         blocking_inst_id AS nb_i, blocking_session AS nb_s, 'go' AS st
  FROM n {start_filter}
  UNION ALL
  SELECT w.dbid, w.sample_id, w.s_i, w.s_s, w.depth + 1,
         CASE WHEN x.inst_id IS NULL OR list_contains(w.visited, x.inst_id || ':' || x.session_id)
              THEN w.path ELSE list_append(w.path, x.label) END,
         CASE WHEN x.inst_id IS NULL THEN w.visited ELSE list_append(w.visited, x.inst_id || ':' || x.session_id) END,
         CASE WHEN x.inst_id IS NULL THEN w.nb_i WHEN list_contains(w.visited, x.inst_id || ':' || x.session_id)
              THEN w.cur_i ELSE x.inst_id END,
         CASE WHEN x.inst_id IS NULL THEN w.nb_s WHEN list_contains(w.visited, x.inst_id || ':' || x.session_id)
              THEN w.cur_s ELSE x.session_id END,
         x.blocking_inst_id, x.blocking_session,
         CASE WHEN x.inst_id IS NULL THEN 'unsampled'
              WHEN list_contains(w.visited, x.inst_id || ':' || x.session_id) THEN 'cycle' ELSE 'go' END
  FROM walk w LEFT JOIN n x ON x.dbid = w.dbid AND x.sample_id = w.sample_id
                           AND x.inst_id = w.nb_i AND x.session_id = w.nb_s
  WHERE w.st = 'go' AND w.nb_s IS NOT NULL),
last AS (SELECT * FROM walk
         QUALIFY row_number() OVER (PARTITION BY dbid, sample_id, s_i, s_s ORDER BY depth DESC) = 1)
"""

WAIT_CHAIN_REPORT_SQL = "WITH RECURSIVE s AS (SELECT DISTINCT * FROM activity_samples WHERE sample_time BETWEEN " \
    "TIMESTAMP '2025-06-02 00:00:00' AND TIMESTAMP '2025-06-16 00:00:00')," + _WALK.format(
        label="coalesce(event, 'ON CPU')", start_filter="") + """,
g AS (SELECT array_to_string(path, ' -> ') AS wait_chain, st = 'cycle' AS cycle, count(*) AS samples
      FROM last GROUP BY ALL),
t AS (SELECT sum(samples) AS total FROM g)
SELECT wait_chain, cycle, samples, samples * 10 AS seconds,
       CAST((samples * 200 + 1209600) // 2419200 AS DOUBLE) / 10 AS aas,
       CAST((samples * 200 + total) // (2 * total) AS INTEGER) AS pct
FROM g, t ORDER BY samples DESC, wait_chain, cycle LIMIT 30
"""


def final_blockers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waiters per final blocker of every blocking chain (cycles left out)."""
    return G.final_blockers(_samples(spark, base_dir, WALK_COLUMNS + ["sql_id", "current_obj", "time_waited_us"]))


FINAL_BLOCKERS_SQL = "WITH RECURSIVE s AS (SELECT DISTINCT * FROM activity_samples)," + _WALK.format(
    label="event", start_filter="WHERE blocking_session IS NOT NULL") + """
SELECT l.dbid, l.cur_i AS final_inst_id, l.cur_s AS final_session_id, st0.event, st0.sql_id, st0.current_obj,
       count(DISTINCT (st0.inst_id, st0.session_id)) AS held_sessions, count(*) AS samples,
       max(st0.time_waited_us) AS max_wait_us
FROM last l JOIN s st0 ON st0.dbid = l.dbid AND st0.sample_id = l.sample_id AND st0.inst_id = l.s_i
                       AND st0.session_id = l.s_s
WHERE l.st <> 'cycle'
GROUP BY ALL
"""


def blocking_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-down blocking trees of every tick."""
    return G.blocking_tree(_samples(spark, base_dir, WALK_COLUMNS))


BLOCKING_TREE_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT * FROM activity_samples),
roots AS (SELECT * FROM s r WHERE blocking_session IS NULL AND EXISTS (
            SELECT 1 FROM s c WHERE c.dbid = r.dbid AND c.sample_id = r.sample_id
              AND c.blocking_inst_id = r.inst_id AND c.blocking_session = r.session_id)),
t AS (SELECT dbid, sample_id, inst_id, session_id, inst_id AS root_inst_id, session_id AS root_session_id,
             1 AS level, inst_id || ':' || session_id AS path FROM roots
      UNION ALL
      SELECT c.dbid, c.sample_id, c.inst_id, c.session_id, t.root_inst_id, t.root_session_id, t.level + 1,
             t.path || ' > ' || c.inst_id || ':' || c.session_id
      FROM t JOIN s c ON c.dbid = t.dbid AND c.sample_id = t.sample_id
                     AND c.blocking_inst_id = t.inst_id AND c.blocking_session = t.session_id
      WHERE t.level < 10000)
SELECT dbid, sample_id, inst_id, session_id, root_inst_id, root_session_id, CAST(level AS INTEGER) AS level, path,
       NOT EXISTS (SELECT 1 FROM s c WHERE c.dbid = t.dbid AND c.sample_id = t.sample_id
                   AND c.blocking_inst_id = t.inst_id AND c.blocking_session = t.session_id) AS is_leaf
FROM t
"""


def lock_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lock waiters paired with the sessions holding the lock, per tick."""
    cols = ["sample_time", "event", "current_obj", "sql_id", "time_waited_us", "blocking_inst_id", "blocking_session"]
    return G.lock_conflicts(_samples(spark, base_dir, cols))


LOCK_CONFLICTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples)
SELECT w.dbid, w.sample_id, w.sample_time, w.event AS lock_event, w.current_obj AS object_id,
       w.blocking_inst_id AS holder_inst_id, w.blocking_session AS holder_session_id,
       h.session_id IS NOT NULL AS holder_sampled, coalesce(h.event, CASE WHEN h.session_id IS NOT NULL
       THEN 'ON CPU' END) AS holder_state, h.sql_id AS holder_sql_id,
       w.inst_id AS waiter_inst_id, w.session_id AS waiter_session_id, w.sql_id AS waiter_sql_id,
       w.time_waited_us AS waited_us
FROM s w LEFT JOIN s h ON h.dbid = w.dbid AND h.sample_id = w.sample_id AND h.inst_id = w.blocking_inst_id
                      AND h.session_id = w.blocking_session
WHERE w.event LIKE '%lock%' AND w.blocking_session IS NOT NULL
"""


def block_to_segment(spark: SparkSession, base_dir: str, bin_blocks: int = 1024) -> DataFrame:
    """Samples and distinct blocks per segment whose extent holds the sampled block.

    Samples are first counted per block, so only distinct blocks enter the
    range join; extents are binned on the block axis.
    """
    s = _samples(spark, base_dir, ["current_file", "current_block"]).where(
        (F.col("current_file") > 0) & (F.col("current_block") > 0))
    blocks = s.groupBy("dbid", "current_file", "current_block").agg(F.count(F.lit(1)).alias("_n"))
    ext = (read_table(spark, base_dir, "extents")
           .select("dbid", F.col("file_id").alias("current_file"), F.col("block_id").alias("_lo"),
                   (F.col("block_id") + F.col("blocks") - 1).alias("_hi"), "owner", "segment_name", "segment_type"))
    hit = point_in_range_join(blocks, ext, ["dbid", "current_file"], "current_block", "_lo", "_hi",
                              bin_blocks, how="left")
    return hit.groupBy("dbid", "owner", "segment_name", "segment_type").agg(
        F.sum("_n").alias("samples"), F.count(F.lit(1)).alias("blocks"))


BLOCK_TO_SEGMENT_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples WHERE current_file > 0 AND current_block > 0)
SELECT s.dbid, e.owner, e.segment_name, e.segment_type, count(*) AS samples,
       count(DISTINCT (s.current_file, s.current_block)) AS blocks
FROM s LEFT JOIN extents e ON e.dbid = s.dbid AND e.file_id = s.current_file
     AND s.current_block BETWEEN e.block_id AND e.block_id + e.blocks - 1
GROUP BY ALL
"""


def exec_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every sampled execution, how many other executions of its statement overlapped it.

    Counts come from ordered counting instead of pairing executions:
    overlapping(a) = #{b: b.start < a.end} - #{b: b.end <= a.start}, corrected
    for a itself and for zero-length executions at a's instant; a hot
    statement's executions are spread over (statement, hour) partitions.
    """
    keys = ["dbid", "sql_id", "inst_id", "session_id", "session_serial", "sql_exec_id", "sql_exec_start"]
    s = _samples(spark, base_dir, ["sql_id", "sql_exec_id", "sql_exec_start", "session_serial", "sample_time"]).where(
        F.col("sql_id").isNotNull() & F.col("sql_exec_id").isNotNull() & F.col("sql_exec_start").isNotNull())
    ex = s.groupBy(*keys).agg(F.max("sample_time").alias("exec_end"), F.count(F.lit(1)).alias("samples"))
    grp = ["dbid", "sql_id"]
    ident = [c for c in keys if c not in grp]
    counts = interval_overlap_counts(ex, grp, ident, "sql_exec_start", "exec_end")
    return ex.join(counts, keys).select(*keys, "exec_end", "samples", "overlapping")


EXEC_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples
           WHERE sql_id IS NOT NULL AND sql_exec_id IS NOT NULL AND sql_exec_start IS NOT NULL),
e AS (SELECT dbid, sql_id, inst_id, session_id, session_serial, sql_exec_id, sql_exec_start,
             max(sample_time) AS exec_end, count(*) AS samples FROM s GROUP BY ALL)
SELECT a.dbid, a.sql_id, a.inst_id, a.session_id, a.session_serial, a.sql_exec_id, a.sql_exec_start, a.exec_end,
       a.samples,
       (SELECT count(*) FROM e b WHERE b.dbid = a.dbid AND b.sql_id = a.sql_id
          AND a.sql_exec_start < b.exec_end AND a.exec_end > b.sql_exec_start
          AND NOT (b.inst_id = a.inst_id AND b.session_id = a.session_id AND b.session_serial = a.session_serial
                   AND b.sql_exec_id = a.sql_exec_id AND b.sql_exec_start = a.sql_exec_start)) AS overlapping
FROM e a
"""


def sample_snapshot_bracket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every sample between the counter snapshots of its instance."""
    s = _samples(spark, base_dir, ["sample_time"]).select("dbid", "inst_id", "sample_id", "session_id", "sample_time")
    marks = (read_table(spark, base_dir, "session_counters").where(F.col("scope") == "INSTANCE")
             .select("dbid", "inst_id", "snap_id", "snap_time").distinct())
    b = asof_bracket(s, marks, ["dbid", "inst_id"], "sample_time", "snap_time", "snap_id")
    position = (F.when(~F.col("has_marks"), "none").when(F.col("prev_id").isNull(), "before")
                .when(F.col("next_id").isNull(), "after").otherwise("between"))
    return b.select("dbid", "inst_id", "sample_id", "session_id",
                    F.when(F.col("has_marks"), F.col("prev_id")).alias("prev_snap_id"),
                    F.when(F.col("has_marks"), F.col("next_id")).alias("next_snap_id"),
                    position.alias("position"))


SAMPLE_SNAPSHOT_BRACKET_SQL = """
WITH s AS (SELECT DISTINCT dbid, inst_id, sample_id, session_id, sample_time FROM activity_samples),
m AS (SELECT DISTINCT dbid, inst_id, snap_id, snap_time FROM session_counters WHERE scope = 'INSTANCE'),
k AS (SELECT DISTINCT dbid, inst_id FROM m),
b AS (SELECT s.*,
        (SELECT arg_max(snap_id, (snap_time, snap_id)) FROM m WHERE m.dbid = s.dbid AND m.inst_id = s.inst_id
           AND m.snap_time < s.sample_time) AS prev_snap_id,
        (SELECT arg_min(snap_id, (snap_time, snap_id)) FROM m WHERE m.dbid = s.dbid AND m.inst_id = s.inst_id
           AND m.snap_time > s.sample_time) AS next_snap_id,
        EXISTS (SELECT 1 FROM k WHERE k.dbid = s.dbid AND k.inst_id = s.inst_id) AS has_marks
      FROM s)
SELECT dbid, inst_id, sample_id, session_id, prev_snap_id, next_snap_id,
       CASE WHEN NOT has_marks THEN 'none' WHEN prev_snap_id IS NULL THEN 'before'
            WHEN next_snap_id IS NULL THEN 'after' ELSE 'between' END AS position
FROM b
"""
