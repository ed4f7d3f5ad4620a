"""Reports on stored objects: what fills the buffer cache and the column store, how tables refer to one another and change, and
which indexes lose density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators.hierarchy import reachable
from fleetscope.sources.tables import read_table

#: Ages of statistics are counted back from here.
STATISTICS_END = "2025-06-02 00:00:00"


def _records(spark: SparkSession, base_dir: str, kind: str, *columns: str) -> DataFrame:
    """The records of one kind, repeated deliveries once."""
    records = read_table(spark, base_dir, "object_records").where(F.col("kind") == kind)
    return records.select("record_id", "dbid", *columns).distinct()


def cache_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buffers and bytes that each object holds in an instance's cache, and its share of the buffers in use."""
    used = _records(spark, base_dir, "CACHED BLOCK", "inst_id", "tablespace_name", "object_id", "bytes", "block_state").where(
        "block_state <> 'free'")
    held = used.groupBy("dbid", "inst_id", "tablespace_name", "object_id").agg(
        F.count("*").alias("buffers"), F.sum("bytes").alias("cached_bytes"))
    total = F.sum("cached_bytes").over(Window.partitionBy("dbid", "inst_id"))
    return held.withColumn("pct_of_used", 100.0 * F.col("cached_bytes") / total)


CACHE_OCCUPANCY_SQL = """
SELECT dbid, inst_id, tablespace_name, object_id, count(*) AS buffers, sum(bytes) AS cached_bytes,
       100.0 * sum(bytes) / sum(sum(bytes)) OVER (PARTITION BY dbid, inst_id) AS pct_of_used
FROM (SELECT DISTINCT * FROM object_records) WHERE kind = 'CACHED BLOCK' AND block_state <> 'free'
GROUP BY dbid, inst_id, tablespace_name, object_id
"""


def cache_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored size, size in memory and percent loaded of each segment in an instance's column store."""
    parts = _records(spark, base_dir, "COLUMN STORE", "inst_id", "owner", "object_name", "bytes", "memory_bytes", "bytes_not_loaded")
    sums = parts.groupBy("dbid", "inst_id", "owner", "object_name").agg(
        *[F.sum(c).alias(c) for c in ("bytes", "memory_bytes", "bytes_not_loaded")])
    loaded = 100.0 * (F.col("bytes") - F.col("bytes_not_loaded")) / F.nullif(F.col("bytes"), F.lit(0))
    return sums.withColumn("pct_loaded", loaded)


CACHE_POPULATION_SQL = """
SELECT dbid, inst_id, owner, object_name, sum(bytes) AS bytes, sum(memory_bytes) AS memory_bytes, sum(bytes_not_loaded) AS bytes_not_loaded,
       100.0 * (sum(bytes) - sum(bytes_not_loaded)) / nullif(sum(bytes), 0) AS pct_loaded
FROM (SELECT DISTINCT * FROM object_records) WHERE kind = 'COLUMN STORE' GROUP BY dbid, inst_id, owner, object_name
"""


def unindexed_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign keys whose columns, in any order, are not the first columns of an index of their table."""
    table = ["dbid", "owner", "object_name"]
    keys = _records(spark, base_dir, "FOREIGN KEY", "owner", "object_name", "key_name", "column_names", "referenced_table").drop(
        "record_id").distinct()
    indexes = _records(spark, base_dir, "INDEX", "owner", "object_name", F.col("column_names").alias("indexed")).drop("record_id")
    first = F.slice("indexed", F.lit(1), F.size("column_names"))
    covered = keys.join(indexes, table).where(F.size(F.array_except("column_names", first)) == 0).select(*table, "key_name")
    return keys.join(covered, [*table, "key_name"], "left_anti").select(*table, "key_name", "column_names", "referenced_table")


UNINDEXED_FOREIGN_KEYS_SQL = """
WITH r AS (SELECT DISTINCT dbid, kind, owner, object_name, key_name, column_names, referenced_table FROM object_records)
SELECT dbid, owner, object_name, key_name, column_names, referenced_table FROM r AS k
WHERE kind = 'FOREIGN KEY' AND NOT EXISTS (
  SELECT 1 FROM r AS i WHERE i.kind = 'INDEX' AND i.dbid = k.dbid AND i.owner = k.owner AND i.object_name = k.object_name
    AND list_has_all(i.column_names[1:len(k.column_names)], k.column_names))
"""


def dependency_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tables that each table depends on through foreign keys, directly or through others, with the fewest keys between."""
    keys = _records(spark, base_dir, "FOREIGN KEY", "object_name", "referenced_table").where(
        "object_name IS NOT NULL AND referenced_table IS NOT NULL")
    table = lambda name: F.struct("dbid", F.col(name).alias("name"))
    return reachable(keys.select(table("object_name").alias("node"), table("referenced_table").alias("up"))).select(
        "node.dbid", F.col("node.name").alias("table_name"), F.col("up.name").alias("depends_on"), "level")


DEPENDENCY_TREE_SQL = """
WITH RECURSIVE k AS (SELECT DISTINCT dbid, object_name AS a, referenced_table AS b FROM object_records
                     WHERE kind = 'FOREIGN KEY' AND object_name IS NOT NULL AND referenced_table IS NOT NULL),
n AS (SELECT dbid, count(DISTINCT a) AS most FROM k GROUP BY dbid),
w AS (SELECT dbid, a, b, 1 AS level FROM k
      UNION
      SELECT w.dbid, w.a, k.b, level + 1 FROM w JOIN k ON k.dbid = w.dbid AND k.a = w.b JOIN n ON n.dbid = w.dbid AND level < most)
SELECT dbid, a AS table_name, b AS depends_on, min(level) AS level FROM w GROUP BY dbid, a, b
"""


def density_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the rows per leaf block of each index change with the age of its statistics, in rows a block for each day back.

    The indexes that lost most density come first.  NULL where fewer than two records have leaf blocks.
    """
    stats = _records(spark, base_dir, "INDEX STATS", "object_id", "recorded_at", "row_count", "leaf_blocks")
    density = F.when(F.col("leaf_blocks") > 0, F.col("row_count") / F.col("leaf_blocks"))
    days_back = F.timestamp_diff("SECOND", "recorded_at", F.lit(STATISTICS_END).cast("timestamp_ntz")) / 86400
    trends = stats.withColumn("density", density).groupBy("dbid", "object_id").agg(
        F.count("density").alias("records"), F.min("recorded_at").alias("first_at"), F.max("recorded_at").alias("last_at"),
        F.min("density").alias("least_rows_per_block"), F.max("density").alias("most_rows_per_block"),
        F.regr_slope("density", days_back).alias("slope"))
    names = read_table(spark, base_dir, "extents").select("dbid", "object_id", "owner", "segment_name").distinct()
    return trends.join(names, ["dbid", "object_id"], "left").select(
        "dbid", "object_id", "owner", F.col("segment_name").alias("index_name"), "records", "first_at", "last_at", "least_rows_per_block",
        "most_rows_per_block", F.when(F.col("records") > 1, F.col("slope")).alias("slope")).orderBy(F.desc_nulls_last("slope"), "dbid", "object_id")


DENSITY_TREND_SQL = f"""
WITH s AS (SELECT DISTINCT record_id, dbid, object_id, recorded_at, CASE WHEN leaf_blocks > 0 THEN row_count / leaf_blocks END AS density,
                  date_diff('second', recorded_at, TIMESTAMP '{STATISTICS_END}') / 86400 AS age FROM object_records WHERE kind = 'INDEX STATS'),
e AS (SELECT DISTINCT dbid, object_id, owner, segment_name FROM extents)
SELECT s.dbid, s.object_id, owner, segment_name AS index_name, count(density) AS records, min(recorded_at) AS first_at,
       max(recorded_at) AS last_at, min(density) AS least_rows_per_block, max(density) AS most_rows_per_block,
       CASE WHEN count(density) > 1 THEN regr_slope(density, age) END AS slope
FROM s LEFT JOIN e USING (dbid, object_id) GROUP BY ALL
"""


def table_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts, updates and deletes of each table over all recorded days, and their sum as percent of its rows.

    The rows are those of the latest count; without one, or for an empty table, there is no percentage.
    """
    changes = ["inserts", "updates", "deletes"]
    records = _records(spark, base_dir, "TABLE CHANGES", "owner", "object_name", "recorded_at", "row_count", *changes)
    counted = F.when(F.col("row_count").isNotNull(), F.struct("recorded_at", "row_count"))
    summed = records.groupBy("dbid", "owner", "object_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in changes], F.max(counted)["row_count"].alias("row_count"))
    total = sum(F.col(c) for c in changes)
    return summed.withColumn("pct_changed", F.when(F.col("row_count") > 0, 100.0 * total / F.col("row_count")))


TABLE_CHURN_SQL = """
WITH t AS (SELECT dbid, owner, object_name, coalesce(sum(inserts), 0) AS inserts, coalesce(sum(updates), 0) AS updates,
                  coalesce(sum(deletes), 0) AS deletes,
                  (list(row_count ORDER BY recorded_at DESC NULLS LAST, row_count DESC) FILTER (WHERE row_count IS NOT NULL))[1] AS row_count
           FROM (SELECT DISTINCT * FROM object_records) WHERE kind = 'TABLE CHANGES' GROUP BY dbid, owner, object_name)
SELECT *, CASE WHEN row_count > 0 THEN 100.0 * (inserts + updates + deletes) / row_count END AS pct_changed FROM t
"""
