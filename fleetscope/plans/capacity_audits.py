"""Capacity reports, profiles and audits, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import audits as D
from fleetscope.operators import capacity as K
from fleetscope.sources.tables import read_distinct, read_table


def _files(spark, base_dir):
    return read_distinct(spark, base_dir, "datafiles")


def _extents(spark, base_dir):
    return read_distinct(spark, base_dir, "extents")


def space_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, used, free and percent used per tablespace with headroom and alert."""
    return K.space_usage(_files(spark, base_dir), _extents(spark, base_dir))


SPACE_USAGE_SQL = """
WITH u AS (SELECT dbid, file_id, sum(CAST(blocks AS BIGINT) * 8192) AS used FROM extents GROUP BY ALL),
g AS (SELECT f.dbid, f.tablespace_name, sum(bytes) AS size_bytes, sum(greatest(bytes, max_bytes)) AS max_bytes,
             CAST(coalesce(sum(u.used), 0) AS BIGINT) AS used_bytes
      FROM datafiles f LEFT JOIN u USING (dbid, file_id) GROUP BY ALL)
SELECT dbid, tablespace_name, CAST(size_bytes AS BIGINT) AS size_bytes, CAST(max_bytes AS BIGINT) AS max_bytes,
       used_bytes, CAST(size_bytes - used_bytes AS BIGINT) AS free_bytes,
       CAST(ceil(100 * used_bytes / size_bytes) AS INTEGER) AS pct_used,
       100.0 * (max_bytes - used_bytes) / max_bytes AS headroom_pct, 100.0 * (max_bytes - used_bytes) / max_bytes < 10 AS alert
FROM g
"""


def extent_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free gaps between consecutive extents of each file."""
    return K.extent_gaps(_extents(spark, base_dir))


EXTENT_GAPS_SQL = """
WITH e AS (SELECT dbid, file_id, block_id,
                  lag(block_id + blocks - 1) OVER (PARTITION BY dbid, file_id ORDER BY block_id) AS prev_end FROM extents),
g AS (SELECT dbid, file_id, prev_end + 1 AS gap_start, block_id - prev_end - 1 AS gap_blocks FROM e
      WHERE block_id > prev_end + 1)
SELECT *, sum(gap_blocks) OVER (PARTITION BY dbid, file_id) AS file_gap_blocks FROM g
"""


def shrinkable_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes above each file's highest used block, and the segment holding that block."""
    return K.shrinkable_space(_files(spark, base_dir), _extents(spark, base_dir))


SHRINKABLE_SPACE_SQL = """
WITH l AS (SELECT dbid, file_id, max(block_id + blocks - 1) AS last_block,
                  arg_max(owner, block_id + blocks - 1) AS owner, arg_max(segment_name, block_id + blocks - 1) AS segment_name
           FROM extents GROUP BY ALL)
SELECT f.dbid, f.file_id, f.tablespace_name, f.bytes, l.last_block,
       CAST(coalesce(l.last_block * f.block_size, 0) AS BIGINT) AS min_bytes,
       f.bytes - CAST(coalesce(l.last_block * f.block_size, 0) AS BIGINT) AS shrinkable_bytes, l.owner, l.segment_name
FROM datafiles f LEFT JOIN l USING (dbid, file_id)
"""


def growth_blockers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments whose next extent exceeds the largest free range in their tablespace."""
    return K.growth_blockers(_files(spark, base_dir), _extents(spark, base_dir))


GROWTH_BLOCKERS_SQL = """
WITH e AS (SELECT *, block_id + blocks - 1 AS end_block,
                  lag(block_id + blocks - 1) OVER (PARTITION BY dbid, file_id ORDER BY block_id) AS prev_end FROM extents),
gaps AS (SELECT e.dbid, f.tablespace_name, (e.block_id - e.prev_end - 1) * f.block_size AS free
         FROM e JOIN datafiles f USING (dbid, file_id) WHERE e.block_id > e.prev_end + 1),
tails AS (SELECT f.dbid, f.tablespace_name, f.bytes - coalesce(max(e.end_block) * f.block_size, 0) AS free
          FROM datafiles f LEFT JOIN e USING (dbid, file_id) GROUP BY f.dbid, f.tablespace_name, f.file_id, f.bytes, f.block_size),
fr AS (SELECT dbid, tablespace_name, max(free) AS largest FROM (SELECT * FROM gaps UNION ALL SELECT * FROM tails) GROUP BY ALL),
undo AS (SELECT DISTINCT dbid, tablespace_name FROM datafiles WHERE contents = 'UNDO'),
s AS (SELECT dbid, owner, segment_name, partition_name, tablespace_name, sum(CAST(blocks AS BIGINT) * 8192) AS seg_bytes
      FROM extents GROUP BY ALL),
x AS (SELECT s.*, CAST(CASE WHEN seg_bytes < 1048576 THEN 65536 WHEN seg_bytes < 67108864 THEN 1048576
                       WHEN seg_bytes < 1073741824 THEN 8388608 ELSE 67108864 END AS BIGINT) AS next_bytes,
             CAST(coalesce(fr.largest, 0) AS BIGINT) AS largest_free_bytes
      FROM s LEFT JOIN fr USING (dbid, tablespace_name)
      WHERE NOT EXISTS (SELECT 1 FROM undo WHERE undo.dbid = s.dbid AND undo.tablespace_name = s.tablespace_name))
SELECT dbid, owner, segment_name, partition_name, tablespace_name, CAST(seg_bytes AS BIGINT) AS seg_bytes, next_bytes,
       largest_free_bytes FROM x WHERE next_bytes > largest_free_bytes
"""


def growth_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which file to grow, or that a file must be added, for tablespaces over 90 percent full."""
    return K.growth_plan(_files(spark, base_dir), _extents(spark, base_dir))


GROWTH_PLAN_SQL = """
WITH u AS (SELECT dbid, file_id, sum(CAST(blocks AS BIGINT) * 8192) AS used FROM extents GROUP BY ALL),
g AS (SELECT f.dbid, f.tablespace_name, 100.0 * coalesce(sum(u.used), 0) / sum(bytes) AS pct_used
      FROM datafiles f LEFT JOIN u USING (dbid, file_id) GROUP BY ALL),
full_ts AS (SELECT * FROM g WHERE pct_used > 90 AND NOT EXISTS (SELECT 1 FROM datafiles d WHERE d.dbid = g.dbid
            AND d.tablespace_name = g.tablespace_name AND d.contents = 'UNDO')),
pick AS (SELECT dbid, tablespace_name, arg_min(file_id, file_id) AS file_id, arg_min(bytes, file_id) AS bytes
         FROM datafiles WHERE bytes < 20000000000 GROUP BY ALL)
SELECT t.dbid, t.tablespace_name, t.pct_used, CASE WHEN p.file_id IS NULL THEN 'add file' ELSE 'resize' END AS action,
       p.file_id, p.bytes,
       CAST(CASE WHEN p.bytes < 5000000000 THEN 2 * p.bytes ELSE p.bytes + 10000000000 END AS BIGINT) AS new_bytes
FROM full_ts t LEFT JOIN pick p USING (dbid, tablespace_name)
"""


def hot_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks read and written per instance and file from sampled I/O waits (at least 100)."""
    cols = ["session_state", "event", "p1", "p3", "time_waited_us"]
    return K.hot_files(read_distinct(spark, base_dir, "activity_samples", cols), _files(spark, base_dir))


HOT_FILES_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples),
io AS (SELECT dbid, inst_id, p1 AS file_id, p3, time_waited_us,
              session_state = 'WAITING' AND event IN ('data block single read', 'data block multi read', 'direct path scan') AS r,
              event = 'temp segment write' AS w FROM s
       WHERE (session_state = 'WAITING' AND event IN ('data block single read', 'data block multi read', 'direct path scan'))
          OR event = 'temp segment write'),
g AS (SELECT dbid, inst_id, file_id, CAST(coalesce(sum(p3) FILTER (WHERE r), 0) AS BIGINT) AS read_blocks,
             CAST(coalesce(sum(p3) FILTER (WHERE w), 0) AS BIGINT) AS write_blocks,
             avg(time_waited_us / 1000.0) FILTER (WHERE r AND time_waited_us > 0) AS avg_read_ms
      FROM io GROUP BY ALL)
SELECT g.dbid, g.inst_id, g.file_id, f.file_path, read_blocks, write_blocks, avg_read_ms
FROM g LEFT JOIN datafiles f ON f.dbid = g.dbid AND f.file_id = g.file_id
WHERE read_blocks + write_blocks >= 100
"""


def segment_io_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled reads and writes per segment with their shares of the database and segment size."""
    cols = ["current_obj", "delta_read_io_requests", "delta_write_io_requests"]
    return K.segment_io_share(read_distinct(spark, base_dir, "activity_samples", cols), _extents(spark, base_dir))


SEGMENT_IO_SHARE_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples WHERE current_obj >= 0),
g AS (SELECT dbid, current_obj AS object_id, CAST(coalesce(sum(delta_read_io_requests), 0) AS BIGINT) AS reads,
             CAST(coalesce(sum(delta_write_io_requests), 0) AS BIGINT) AS writes FROM s GROUP BY ALL),
e AS (SELECT dbid, object_id, min((owner, segment_name)) AS n, sum(CAST(blocks AS BIGINT) * 8192) AS seg_bytes
      FROM extents GROUP BY ALL)
SELECT g.dbid, g.object_id, e.n[1] AS owner, e.n[2] AS segment_name, reads, writes,
       CASE WHEN sum(reads) OVER (PARTITION BY g.dbid) <> 0 THEN reads / sum(reads) OVER (PARTITION BY g.dbid) END AS read_share,
       CASE WHEN sum(writes) OVER (PARTITION BY g.dbid) <> 0 THEN writes / sum(writes) OVER (PARTITION BY g.dbid) END AS write_share,
       CAST(e.seg_bytes AS BIGINT) AS seg_bytes
FROM g LEFT JOIN e USING (dbid, object_id)
"""


def group_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of segments per extent count."""
    return K.group_size_distribution(read_table(spark, base_dir, "extents"))


GROUP_SIZE_DISTRIBUTION_SQL = """
SELECT extents, count(*) AS segments FROM (SELECT dbid, object_id, count(*) AS extents FROM extents GROUP BY ALL)
GROUP BY extents
"""


def equal_weight_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each segment's extents split into four chunks of about equal size."""
    return K.equal_weight_ranges(_extents(spark, base_dir), n=4)


EQUAL_WEIGHT_RANGES_SQL = """
WITH e AS (SELECT *, sum(blocks) OVER (PARTITION BY dbid, object_id ORDER BY file_id, block_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
                  sum(blocks) OVER (PARTITION BY dbid, object_id) AS total FROM extents),
g AS (SELECT *, CAST(floor((run - 0.01) / (total / 4.0)) AS INTEGER) AS grp FROM e)
SELECT dbid, object_id, grp, arg_min(file_id, (file_id, block_id)) AS first_file,
       arg_min(block_id, (file_id, block_id)) AS first_block, arg_max(file_id, (file_id, block_id)) AS last_file,
       arg_max(block_id + blocks - 1, (file_id, block_id)) AS last_block, count(*) AS extents,
       CAST(sum(blocks) AS BIGINT) AS blocks
FROM g GROUP BY dbid, object_id, grp
"""


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values, NULLs, lowest and highest value of every credit log column."""
    return D.column_profile(read_table(spark, base_dir, "credit_log"))


_CP_COLS = ["credit_log_id", "customer_id", "trans_code", "amount", "remarks", "product_id", "created_date"]


def _txt(c: str) -> str:
    if c == "created_date":
        return ("CASE WHEN {x} IS NULL THEN NULL WHEN microsecond({x}) % 1000000 = 0 THEN strftime({x}, '%Y-%m-%d %H:%M:%S') "
                "ELSE strftime({x}, '%Y-%m-%d %H:%M:%S.%f') END")
    return "CAST({x} AS VARCHAR)"


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, count(*) AS rows, "
    f"count(DISTINCT {c}) AS distinct_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"{_txt(c).format(x=f'min({c})')} AS low, {_txt(c).format(x=f'max({c})')} AS high FROM credit_log"
    for i, c in enumerate(_CP_COLS))


def column_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct counts, exact NULL counts and value ranges of every sample column."""
    return D.column_profile(read_table(spark, base_dir, "activity_samples"), approx=True)


def column_histogram(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Equal-height histogram of credit amounts."""
    c = read_distinct(spark, base_dir, "credit_log").where(F.col("amount").isNotNull())
    return D.equal_height_histogram(c, "amount", "credit_log_id", n).select(
        F.col("bucket").cast("int").alias("bucket"), "rows", "cumulative_rows", "low", "endpoint", "step")


COLUMN_HISTOGRAM_SQL = """
WITH c AS (SELECT DISTINCT * FROM credit_log WHERE amount IS NOT NULL),
b AS (SELECT amount, ntile(10) OVER (ORDER BY amount, credit_log_id) AS bucket FROM c),
g AS (SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS rows, min(amount) AS low, max(amount) AS endpoint FROM b GROUP BY 1)
SELECT bucket, rows, sum(rows) OVER (ORDER BY bucket) AS cumulative_rows, low, endpoint,
       endpoint - lag(endpoint) OVER (ORDER BY bucket) AS step FROM g
"""


def equal_count_ranges(spark: SparkSession, base_dir: str, n: int = 16) -> DataFrame:
    """Credit ids split into 16 consecutive groups of equal size."""
    out = D.equal_count_ranges(read_table(spark, base_dir, "credit_log"), "credit_log_id", n)
    return out.select(F.col("grp").cast("int").alias("grp"), "low_id", "high_id", "ids")


EQUAL_COUNT_RANGES_SQL = """
WITH i AS (SELECT DISTINCT credit_log_id FROM credit_log WHERE credit_log_id IS NOT NULL),
b AS (SELECT credit_log_id, ntile(16) OVER (ORDER BY credit_log_id) AS grp FROM i)
SELECT CAST(grp AS INTEGER) AS grp, min(credit_log_id) AS low_id, max(credit_log_id) AS high_id, count(*) AS ids
FROM b GROUP BY grp
"""

DEPOSIT_CODES = ["D-MANUAL", "D-ONLINE", "D-CARD", "D-WALLETA", "D-WALLETB", "D-WALLETC"]


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows that break the primary key, foreign keys, a check or a unique login."""
    credits = read_table(spark, base_dir, "credit_log")
    accounts = read_table(spark, base_dir, "accounts")
    requests = read_table(spark, base_dir, "account_requests")
    ids = accounts.select(F.col("customer_id").alias("_cid")).distinct()

    def rule(df, name, row_id, n):
        return df.select(F.lit(name).alias("rule"), F.col(row_id).cast("long").alias("row_id"),
                         F.col(n).cast("long").alias("n") if isinstance(n, str) else n.cast("long").alias("n"))

    pk = credits.groupBy("credit_log_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    fk_c = (credits.where(F.col("customer_id").isNotNull())
            .join(ids, credits.customer_id == ids._cid, "left_anti")
            .groupBy("credit_log_id").agg(F.count(F.lit(1)).alias("_n")))
    fk_r = (requests.where(F.col("customer_id").isNotNull())
            .join(ids, requests.customer_id == ids._cid, "left_anti").select("request_id").distinct())
    fk_p = (accounts.where(F.col("parent_id").isNotNull())
            .join(ids, accounts.parent_id == ids._cid, "left_anti").select("customer_id").distinct())
    chk = (credits.where(F.col("trans_code").startswith("D-") & (F.col("amount") <= 0))
           .groupBy("credit_log_id").agg(F.count(F.lit(1)).alias("_n")))
    logins = (accounts.where(F.col("login_name").isNotNull()).groupBy("login_name")
              .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    uk = accounts.join(logins, "login_name").select("customer_id", "_n")
    return (rule(pk, "pk_credit_log", "credit_log_id", "_n")
            .unionByName(rule(fk_c, "fk_credit_customer", "credit_log_id", "_n"))
            .unionByName(rule(fk_r, "fk_request_customer", "request_id", F.lit(1)))
            .unionByName(rule(fk_p, "fk_parent", "customer_id", F.lit(1)))
            .unionByName(rule(chk, "chk_deposit_positive", "credit_log_id", "_n"))
            .unionByName(rule(uk, "uk_login", "customer_id", "_n")))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'pk_credit_log' AS rule, credit_log_id AS row_id, count(*) AS n FROM credit_log GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'fk_credit_customer', credit_log_id, count(*) FROM credit_log c
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = c.customer_id) GROUP BY 2
UNION ALL
SELECT DISTINCT 'fk_request_customer', request_id, 1 FROM account_requests r
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = r.customer_id)
UNION ALL
SELECT DISTINCT 'fk_parent', customer_id, 1 FROM accounts x
WHERE parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = x.parent_id)
UNION ALL
SELECT 'chk_deposit_positive', credit_log_id, count(*) FROM credit_log
WHERE starts_with(trans_code, 'D-') AND amount <= 0 GROUP BY 2
UNION ALL
SELECT 'uk_login', a.customer_id, l.n FROM accounts a
JOIN (SELECT login_name, count(*) AS n FROM accounts WHERE login_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1) l
USING (login_name)
"""


def schema_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column differences between the 2025-06-02 and 2025-06-15 catalog captures."""
    return D.schema_diff(read_distinct(spark, base_dir, "catalog_columns"), "2025-06-02 00:00:00",
                         "2025-06-15 00:00:00")


_ATTRS = ["data_type", "data_length", "data_precision", "data_scale", "nullable"]

SCHEMA_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM catalog_columns WHERE captured_at = TIMESTAMP '2025-06-02 00:00:00'),
b AS (SELECT DISTINCT * FROM catalog_columns WHERE captured_at = TIMESTAMP '2025-06-15 00:00:00'),
j AS (SELECT coalesce(a.dbid, b.dbid) AS dbid, coalesce(a.owner, b.owner) AS owner,
             coalesce(a.table_name, b.table_name) AS table_name, coalesce(a.column_name, b.column_name) AS column_name,
             a.column_name IS NOT NULL AS in_a, b.column_name IS NOT NULL AS in_b,
             concat_ws(',', {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _ATTRS)}) AS d
      FROM a FULL JOIN b ON a.dbid = b.dbid AND a.owner = b.owner AND a.table_name = b.table_name
                        AND a.column_name = b.column_name)
SELECT dbid, owner, table_name, column_name,
       CASE WHEN NOT in_b THEN 'only_a' WHEN NOT in_a THEN 'only_b' ELSE 'different' END AS change,
       CASE WHEN in_a AND in_b THEN d ELSE '' END AS diffs
FROM j WHERE NOT in_a OR NOT in_b OR d <> ''
"""


def catalog_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each database's column catalog as it stood on 2025-06-10."""
    return D.catalog_as_of(read_distinct(spark, base_dir, "catalog_columns"), "2025-06-10 00:00:00")


CATALOG_AS_OF_SQL = """
WITH c AS (SELECT DISTINCT * FROM catalog_columns WHERE captured_at <= TIMESTAMP '2025-06-10 00:00:00'),
l AS (SELECT dbid, max(captured_at) AS captured_at FROM c GROUP BY dbid)
SELECT dbid, owner, table_name, column_name, captured_at, column_id, data_type, data_length, data_precision,
       data_scale, nullable FROM c JOIN l USING (dbid, captured_at)
"""


def partition_horizon(spark: SparkSession, base_dir: str, as_of: str = "2025-06-16 00:00:00",
                      keep_days: int = 365) -> DataFrame:
    """Per partitioned table: days left in its newest monthly partition, age of its oldest, and expiry."""
    return K.partition_horizon(_extents(spark, base_dir), as_of, keep_days)


PARTITION_HORIZON_SQL = """
WITH p AS (SELECT DISTINCT dbid, owner, segment_name, partition_name,
                  make_date(CAST(substr(partition_name, 2, 4) AS INTEGER), CAST(substr(partition_name, 7, 2) AS INTEGER), 1)
                    AS part_start
           FROM extents WHERE regexp_matches(partition_name, '^P\\d{4}_\\d{2}$')),
g AS (SELECT dbid, owner, segment_name, count(*) AS partitions, min(part_start) AS oldest_start,
             max(part_start) AS newest_start FROM p GROUP BY ALL)
SELECT dbid, owner, segment_name, CAST(partitions AS BIGINT) AS partitions, oldest_start, newest_start,
       date_diff('second', TIMESTAMP '2025-06-16 00:00:00', CAST(newest_start + INTERVAL 1 MONTH AS TIMESTAMP)) / 86400.0
         AS days_left,
       date_diff('second', CAST(oldest_start AS TIMESTAMP), TIMESTAMP '2025-06-16 00:00:00') / 86400.0 AS oldest_age_days,
       date_diff('second', CAST(oldest_start AS TIMESTAMP), TIMESTAMP '2025-06-16 00:00:00') / 86400.0 > 365 AS expired
FROM g
"""
