"""Reports on parallel execution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import parallel
from fleetscope.sources.tables import read_table

#: Names that one counter had in earlier releases, and its present name.
RENAMED = {
    "offload bytes returned to balance CPU": "offload bytes pushed back by busy storage",
    "offload bytes returned to balanceCPU u": "offload bytes pushed back by busy storage",
}


def coordinator_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter changes per snapshot interval, summed over each parallel coordinator and its workers."""
    return parallel.coordinator_totals(read_table(spark, base_dir, "parallel_counters"), RENAMED)


COORDINATOR_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT dbid, inst_id, session_id, session_serial, snap_id, value,
                  CASE WHEN stat_name LIKE 'offload bytes %' THEN 'offload bytes pushed back by busy storage' ELSE stat_name END AS stat_name,
                  coalesce(coordinator_inst_id, inst_id) AS i, coalesce(coordinator_id, session_id) AS s,
                  coalesce(coordinator_serial, session_serial) AS n FROM parallel_counters),
p AS (SELECT a.dbid, a.snap_id, max(b.snap_id) AS from_snap_id FROM (SELECT DISTINCT dbid, snap_id FROM c) AS a
      JOIN (SELECT DISTINCT dbid, snap_id FROM c) AS b ON a.dbid = b.dbid AND b.snap_id < a.snap_id GROUP BY ALL),
d AS (SELECT e.*, from_snap_id, CASE WHEN e.value < b.value THEN e.value ELSE e.value - b.value END AS change,
             (e.i, e.s, e.n) <> (b.i, b.s, b.n) AS moved
      FROM c AS e JOIN p USING (dbid, snap_id) JOIN c AS b ON b.dbid = e.dbid AND b.inst_id = e.inst_id AND b.session_id = e.session_id
        AND b.session_serial = e.session_serial AND b.stat_name = e.stat_name AND b.snap_id = from_snap_id)
SELECT dbid, from_snap_id, snap_id, i AS coordinator_inst_id, s AS coordinator_id, n AS coordinator_serial, stat_name,
       sum(change) AS change, count(*) AS sessions, coalesce(sum(change) FILTER (WHERE moved), 0) AS moved_change
FROM d GROUP BY ALL
"""
