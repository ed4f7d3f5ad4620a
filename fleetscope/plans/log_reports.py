"""Log and trace reports, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import logs as X
from fleetscope.sources.tables import read_distinct


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_distinct(spark, base_dir, "log_lines")


_LINES = "SELECT DISTINCT ON (file, line_no) * FROM log_lines"
_TRIM = r"regexp_replace(text, '^\s+|\s+$', '', 'g')"
_TS = (r"CASE WHEN regexp_matches({t}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{6}}[+-]\d{{2}}:\d{{2}}$') "
       r"THEN CAST(try_strptime({t}, '%Y-%m-%dT%H:%M:%S.%f%z') AS TIMESTAMP) "
       r"WHEN regexp_matches({t}, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
       r"\d{{2}} \d{{2}}:\d{{2}}:\d{{2}} \d{{4}}$') THEN try_strptime(substr({t}, 5), '%b %d %H:%M:%S %Y') END"
       ).format(t=_TRIM)


def uptime_from_logs(spark: SparkSession, base_dir: str, as_of: str = "2025-06-16 00:00:00") -> DataFrame:
    """Instance starts from alert logs with downtime and the uptime that followed."""
    return X.uptime_from_logs(_lines(spark, base_dir), as_of)


UPTIME_FROM_LOGS_SQL = f"""
WITH l AS (SELECT file, line_no, text, {_TS} AS ts FROM ({_LINES}) WHERE suffix(file, '.log')),
m AS (SELECT * FROM l WHERE ts IS NOT NULL OR starts_with(text, 'Starting engine instance')),
p AS (SELECT file, line_no, lag(ts) OVER (PARTITION BY file ORDER BY line_no) AS down, ts AS up FROM m WHERE ts IS NOT NULL),
s AS (SELECT m.file, m.line_no,
             (SELECT down FROM p WHERE p.file = m.file AND p.line_no < m.line_no ORDER BY p.line_no DESC LIMIT 1) AS down_at,
             (SELECT up FROM p WHERE p.file = m.file AND p.line_no < m.line_no ORDER BY p.line_no DESC LIMIT 1) AS up_at
      FROM m WHERE starts_with(m.text, 'Starting engine instance')),
k AS (SELECT *, lead(down_at) OVER (PARTITION BY file ORDER BY line_no) AS nxt FROM s WHERE down_at IS NOT NULL)
SELECT file, line_no, down_at, up_at, date_diff('microsecond', down_at, up_at) / 1e6 / 60.0 AS minutes_down,
       date_diff('microsecond', up_at, coalesce(nxt, TIMESTAMP '2025-06-16 00:00:00')) / 1e6 / 86400.0 AS days_up
FROM k
"""


def metrics_from_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric readings from log text with their header time and deltas."""
    return X.metrics_from_logs(_lines(spark, base_dir))


METRICS_FROM_LOGS_SQL = f"""
WITH l AS (SELECT file, line_no, text, {_TS} AS lts FROM ({_LINES})),
t AS (SELECT *, last_value(lts IGNORE NULLS) OVER (PARTITION BY file ORDER BY line_no
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ts FROM l),
m AS (SELECT file, line_no, ts, regexp_extract(text, '^metric (\\S+) obj=(\\S+) value=(.*)$', 1) AS metric,
             regexp_extract(text, '^metric (\\S+) obj=(\\S+) value=(.*)$', 2) AS obj,
             TRY_CAST(regexp_extract(text, '^metric (\\S+) obj=(\\S+) value=(.*)$', 3) AS DOUBLE) AS value
      FROM t WHERE regexp_matches(text, '^metric (\\S+) obj=(\\S+) value=(.*)$'))
SELECT *, value - lag(value) OVER (PARTITION BY file, metric, obj ORDER BY line_no) AS delta FROM m
"""


def log_error_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered error lines of all logs and the line after each error-file marker."""
    return X.error_extract(_lines(spark, base_dir))


LOG_ERROR_EXTRACT_SQL = f"""
WITH l AS ({_LINES})
SELECT file, line_no, 'match' AS kind, text FROM l WHERE regexp_matches(text, '^DBX-\\d{{5}}:')
UNION ALL
SELECT a.file, a.line_no, 'after_marker', a.text FROM l a
WHERE NOT regexp_matches(a.text, '^DBX-\\d{{5}}:')
  AND EXISTS (SELECT 1 FROM l m WHERE m.file = a.file AND m.line_no = a.line_no - 1
              AND starts_with(m.text, 'Errors in file'))
"""


def log_text_search(spark: SparkSession, base_dir: str, needle: str = "dbx-01555") -> DataFrame:
    """Log lines containing a string, case ignored."""
    return X.text_search(_lines(spark, base_dir), needle)


LOG_TEXT_SEARCH_SQL = f"""
SELECT file, line_no, text FROM ({_LINES}) WHERE contains(lower(text), 'dbx-01555')
"""

_SAMPLES = f"""
trc AS (SELECT * FROM ({_LINES}) WHERE suffix(file, '.trc')),
mk AS (SELECT *, {_TRIM} = '----- stack sample -----' AS is_marker FROM trc
       WHERE file IN (SELECT file FROM trc WHERE {_TRIM} = '----- stack sample -----')),
n AS (SELECT *, sum(CAST(is_marker AS INTEGER)) OVER (PARTITION BY file ORDER BY line_no
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sample_no FROM mk),
fr AS (SELECT file, sample_no, line_no,
              regexp_replace(regexp_replace(text, '\\+0x\\S*', '', 'g'), '^\\s+|\\s+$', '', 'g') AS frame
       FROM n WHERE NOT is_marker AND sample_no > 0),
smp AS (SELECT n.file, n.sample_no,
               coalesce((SELECT list(frame ORDER BY line_no) FROM fr WHERE fr.file = n.file AND fr.sample_no = n.sample_no
                         AND frame <> ''), []) AS frames
        FROM n WHERE is_marker)
"""


def stack_profile(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Most frequent sampled call stacks after removing frames common to all samples."""
    return X.stack_profile(_lines(spark, base_dir), k)


STACK_PROFILE_SQL = f"""
WITH {_SAMPLES},
r AS (SELECT list_reverse(frames) AS f FROM smp),
b AS (SELECT min(f) AS lo, max(f) AS hi, count(*) AS total FROM r),
c AS (SELECT lo[1:(SELECT coalesce(min(i) - 1, least(len(lo), len(hi))) FROM range(1, least(len(lo), len(hi)) + 1) t(i)
                   WHERE lo[i] <> hi[i])] AS common, total FROM b),
s AS (SELECT array_to_string(f[len(common) + 1:], ';') AS stack, array_to_string(common, ';') AS common, total FROM r, c)
SELECT stack, count(*) AS samples, 100.0 * count(*) / total AS pct, common FROM s GROUP BY stack, common, total
ORDER BY samples DESC, stack LIMIT 20
"""


def collapse_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive identical call stacks per trace file."""
    return X.collapse_runs(_lines(spark, base_dir))


COLLAPSE_RUNS_SQL = f"""
WITH {_SAMPLES},
s AS (SELECT file, sample_no, array_to_string(frames, ';') AS stack FROM smp),
c AS (SELECT *, CASE WHEN lag(stack) OVER (PARTITION BY file ORDER BY sample_no) IS DISTINCT FROM stack THEN 1 ELSE 0 END
              AS new_run FROM s),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY file ORDER BY sample_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS run_no FROM c)
SELECT file, CAST(run_no AS INTEGER) AS run_no, stack, count(*) AS samples FROM r GROUP BY file, run_no, stack
"""


def config_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings whose running value differs from the first value recorded in the log."""
    return X.config_drift(_lines(spark, base_dir))


CONFIG_DRIFT_SQL = f"""
WITH s AS (SELECT file, line_no, regexp_extract(text, 'ALTER SYSTEM SET (\\S+?)=(\\S+)', 1) AS setting,
                  regexp_extract(text, 'ALTER SYSTEM SET (\\S+?)=(\\S+)', 2) AS value
           FROM ({_LINES}) WHERE suffix(file, '.log') AND regexp_matches(text, 'ALTER SYSTEM SET (\\S+?)=(\\S+)')),
g AS (SELECT file, setting, arg_min(value, line_no) AS stored_value, arg_max(value, line_no) AS running_value,
             count(*) AS changes, max(line_no) AS last_line_no FROM s GROUP BY ALL)
SELECT * FROM g WHERE stored_value <> running_value
"""
