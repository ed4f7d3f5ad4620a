"""Everyday relational reports over the telemetry tables: summaries, subtotals, pivots, set operations,
conditional joins, calendar and numeric formatting, and user functions.

These use Spark's built-in operators directly; each is a report a fleet
administrator runs, with reference SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.expr import ratio_half_up, seconds_between
from fleetscope.operators.activity import PHASE_FLAGS
from fleetscope.sources.tables import read_distinct, read_table


def _samples(spark, base_dir, columns):
    return read_distinct(spark, base_dir, "activity_samples", columns)


def statement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per database: interval rows, distinct statements, total, mean, lowest and highest elapsed time."""
    h = read_distinct(spark, base_dir, "statement_history")
    return h.groupBy("dbid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sql_id").alias("statements"),
        F.sum("elapsed_us_delta").alias("elapsed_us"), F.avg("elapsed_us_delta").alias("mean_elapsed_us"),
        F.min("elapsed_us_delta").alias("min_elapsed_us"), F.max("elapsed_us_delta").alias("max_elapsed_us"))


STATEMENT_SUMMARY_SQL = """
SELECT dbid, count(*) AS rows, count(DISTINCT sql_id) AS statements, sum(elapsed_us_delta) AS elapsed_us,
       avg(elapsed_us_delta) AS mean_elapsed_us, min(elapsed_us_delta) AS min_elapsed_us,
       max(elapsed_us_delta) AS max_elapsed_us
FROM (SELECT DISTINCT * FROM statement_history) GROUP BY dbid
"""


def event_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct wait events and how many samples each has, per database."""
    s = _samples(spark, base_dir, ["event"])
    return s.groupBy("dbid", "event").agg(F.count(F.lit(1)).alias("samples"))


EVENT_FREQUENCIES_SQL = """
SELECT dbid, event, count(*) AS samples FROM (SELECT DISTINCT * FROM activity_samples) GROUP BY ALL
"""


def wait_class_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples per database, instance and wait class with instance and database subtotals and a grand total."""
    s = _samples(spark, base_dir, ["wait_class"]).withColumn("class_label", F.coalesce("wait_class", F.lit("CPU")))
    g = s.rollup("dbid", "inst_id", "class_label").agg(
        F.count(F.lit(1)).alias("samples"), F.grouping_id().alias("level"))
    return g.select("dbid", "inst_id", "class_label", F.col("level").cast("int").alias("level"), "samples")


WAIT_CLASS_ROLLUP_SQL = """
SELECT dbid, inst_id, coalesce(wait_class, 'CPU') AS class_label,
       CAST(grouping(dbid, inst_id, coalesce(wait_class, 'CPU')) AS INTEGER) AS level, count(*) AS samples
FROM (SELECT DISTINCT * FROM activity_samples)
GROUP BY ROLLUP (dbid, inst_id, coalesce(wait_class, 'CPU'))
"""


def session_state_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples for every combination of database, session type and state, totals included."""
    s = _samples(spark, base_dir, ["session_type", "session_state"])
    g = s.cube("dbid", "session_type", "session_state").agg(
        F.count(F.lit(1)).alias("samples"), F.grouping_id().alias("level"))
    return g.select("dbid", "session_type", "session_state", F.col("level").cast("int").alias("level"), "samples")


SESSION_STATE_CUBE_SQL = """
SELECT dbid, session_type, session_state, CAST(grouping(dbid, session_type, session_state) AS INTEGER) AS level,
       count(*) AS samples
FROM (SELECT DISTINCT * FROM activity_samples) GROUP BY CUBE (dbid, session_type, session_state)
"""


def statement_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elapsed time by (database, statement) and by (database, schema), marked by which grouping a row is."""
    h = read_distinct(spark, base_dir, "statement_history")
    h.createOrReplaceTempView("_fleetscope_statement_history")
    return h.sparkSession.sql("""
        SELECT dbid, sql_id, parsing_schema, CAST(grouping_id(dbid, sql_id, parsing_schema) AS INT) AS level,
               sum(elapsed_us_delta) AS elapsed_us, sum(executions_delta) AS executions
        FROM _fleetscope_statement_history
        GROUP BY GROUPING SETS ((dbid, sql_id), (dbid, parsing_schema))""")


STATEMENT_GROUPING_SETS_SQL = """
SELECT dbid, sql_id, parsing_schema, CAST(grouping(dbid, sql_id, parsing_schema) AS INTEGER) AS level,
       sum(elapsed_us_delta) AS elapsed_us, sum(executions_delta) AS executions
FROM (SELECT DISTINCT * FROM statement_history) GROUP BY GROUPING SETS ((dbid, sql_id), (dbid, parsing_schema))
"""


def samples_by_day_instance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples per database and day with one column per instance, zero where an instance has none."""
    s = _samples(spark, base_dir, ["sample_time"])
    p = s.groupBy("dbid", F.to_date("sample_time").alias("day")).pivot("inst_id", [1, 2]).count()
    return p.select("dbid", "day", F.coalesce(F.col("1"), F.lit(0)).alias("inst1_samples"),
                    F.coalesce(F.col("2"), F.lit(0)).alias("inst2_samples"))


SAMPLES_BY_DAY_INSTANCE_SQL = """
SELECT dbid, CAST(sample_time AS DATE) AS day, count(*) FILTER (WHERE inst_id = 1) AS inst1_samples,
       count(*) FILTER (WHERE inst_id = 2) AS inst2_samples
FROM (SELECT DISTINCT * FROM activity_samples) GROUP BY ALL
"""


def phase_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each statement's samples per execution phase: the flag columns turned into one row per set flag."""
    s = _samples(spark, base_dir, ["sql_id", *PHASE_FLAGS]).where(F.col("sql_id").isNotNull())
    long = s.unpivot(["dbid", "sql_id"], PHASE_FLAGS, "phase", "is_set")
    return (long.where(F.col("is_set")).groupBy("dbid", "sql_id", F.expr("substring(phase, 4)").alias("phase"))
            .agg(F.count(F.lit(1)).alias("samples")))


PHASE_REASONS_SQL = " UNION ALL ".join(
    f"SELECT dbid, sql_id, '{f[3:]}' AS phase, count(*) AS samples FROM (SELECT DISTINCT * FROM activity_samples) "
    f"WHERE sql_id IS NOT NULL AND {f} GROUP BY dbid, sql_id" for f in PHASE_FLAGS)


def costliest_plan_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per statement, executions and reads summed over all its rows tied for the highest elapsed time."""
    h = read_distinct(spark, base_dir, "statement_history")
    top = h.withColumn("_r", F.dense_rank().over(Window.partitionBy("dbid", "sql_id")
                                                 .orderBy(F.col("elapsed_us_delta").desc())))
    return top.where(F.col("_r") == 1).groupBy("dbid", "sql_id").agg(
        F.max("elapsed_us_delta").alias("top_elapsed_us"), F.count(F.lit(1)).alias("tied_rows"),
        F.sum("executions_delta").alias("executions"), F.sum("disk_reads_delta").alias("disk_reads"))


COSTLIEST_PLAN_INTERVALS_SQL = """
WITH h AS (SELECT DISTINCT * FROM statement_history),
t AS (SELECT *, dense_rank() OVER (PARTITION BY dbid, sql_id ORDER BY elapsed_us_delta DESC) AS r FROM h)
SELECT dbid, sql_id, max(elapsed_us_delta) AS top_elapsed_us, count(*) AS tied_rows,
       sum(executions_delta) AS executions, sum(disk_reads_delta) AS disk_reads
FROM t WHERE r = 1 GROUP BY dbid, sql_id
"""


def session_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sampled session with its first and last statement and how many samples and statements it had."""
    s = _samples(spark, base_dir, ["session_serial", "sql_id"]).where(F.col("sql_id").isNotNull())
    key = ["dbid", "inst_id", "session_id", "session_serial"]
    g = s.groupBy(*key).agg(
        F.min_by("sql_id", "sample_id").alias("first_sql_id"), F.max_by("sql_id", "sample_id").alias("last_sql_id"),
        F.count(F.lit(1)).alias("samples"), F.count_distinct("sql_id").alias("statements"))
    return g


SESSION_FIRST_LAST_SQL = """
SELECT dbid, inst_id, session_id, session_serial, arg_min(sql_id, sample_id) AS first_sql_id,
       arg_max(sql_id, sample_id) AS last_sql_id, count(*) AS samples, count(DISTINCT sql_id) AS statements
FROM (SELECT DISTINCT * FROM activity_samples) WHERE sql_id IS NOT NULL
GROUP BY dbid, inst_id, session_id, session_serial
"""


def catalog_capture_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table columns in both catalog captures, only in the first, and in either, counted per database."""
    c = read_table(spark, base_dir, "catalog_columns")
    key = ["dbid", "owner", "table_name", "column_name"]
    a = c.where(F.col("captured_at") == F.lit("2025-06-02 00:00:00").cast("timestamp_ntz")).select(*key)
    b = c.where(F.col("captured_at") == F.lit("2025-06-15 00:00:00").cast("timestamp_ntz")).select(*key)
    parts = [("both", a.intersect(b)), ("only_first", a.subtract(b)), ("either", a.union(b).distinct())]
    out = None
    for name, df in parts:
        g = df.groupBy("dbid").agg(F.count(F.lit(1)).alias("columns")).withColumn("set_name", F.lit(name))
        out = g if out is None else out.unionByName(g)
    return out.select("dbid", "set_name", "columns")


CATALOG_CAPTURE_SETS_SQL = """
WITH a AS (SELECT dbid, owner, table_name, column_name FROM catalog_columns WHERE captured_at = TIMESTAMP '2025-06-02'),
b AS (SELECT dbid, owner, table_name, column_name FROM catalog_columns WHERE captured_at = TIMESTAMP '2025-06-15')
SELECT dbid, 'both' AS set_name, count(*) AS columns FROM (SELECT * FROM a INTERSECT SELECT * FROM b) GROUP BY dbid
UNION ALL SELECT dbid, 'only_first', count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b) GROUP BY dbid
UNION ALL SELECT dbid, 'either', count(*) FROM (SELECT * FROM a UNION SELECT * FROM b) GROUP BY dbid
"""


def plans_slower_than_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement intervals whose elapsed time per execution exceeds that of every interval of the other
    plans of the same statement (true when there are no other plans)."""
    h = read_distinct(spark, base_dir, "statement_history").where(F.col("executions_delta") > 0)
    h = h.withColumn("per_exec", F.col("elapsed_us_delta") / F.col("executions_delta"))
    # One row per plan is enough: "> ALL" means above the highest value of the statement's other plans.
    statement = Window.partitionBy("dbid", "sql_id").orderBy(F.col("_high").desc(), "plan_hash_value")
    highest = h.groupBy("dbid", "sql_id", "plan_hash_value").agg(F.max("per_exec").alias("_high"))
    others = highest.withColumn("_place", F.row_number().over(statement)).withColumn(
        "_first", F.first("_high").over(statement)).withColumn(
        "_second", F.lead("_high").over(statement)).select(
        "dbid", "sql_id", "plan_hash_value", F.when(F.col("_place") == 1, F.col("_second")).otherwise(F.col("_first")).alias("_others"))
    return h.join(others, ["dbid", "sql_id", "plan_hash_value"]).where(
        F.col("_others").isNull() | (F.col("per_exec") > F.col("_others"))).select(
        "dbid", "inst_id", "snap_id", "sql_id", "plan_hash_value", "per_exec")


PLANS_SLOWER_THAN_ALL_SQL = """
WITH h AS (SELECT *, elapsed_us_delta / executions_delta AS per_exec FROM (SELECT DISTINCT * FROM statement_history)
           WHERE executions_delta > 0)
SELECT dbid, inst_id, snap_id, sql_id, plan_hash_value, per_exec FROM h a
WHERE per_exec > ALL (SELECT per_exec FROM h b WHERE b.dbid = a.dbid AND b.sql_id = a.sql_id
                      AND b.plan_hash_value <> a.plan_hash_value)
"""


def statement_involvement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples in which each recorded statement ran, itself or as the top-level caller, each sample counted once
    per statement however many of the two columns match.

    The two candidate columns are turned into rows (distinct per sample), so
    the match is an equi-join instead of a join on an OR condition.
    """
    s = _samples(spark, base_dir, ["sql_id", "top_level_sql_id"])
    stmts = read_table(spark, base_dir, "statement_history").select("dbid", "sql_id").distinct()
    cand = s.select("dbid", "inst_id", "sample_id", "session_id",
                    F.explode(F.array_distinct(F.array("sql_id", "top_level_sql_id"))).alias("sql_id"))
    hits = cand.join(stmts, ["dbid", "sql_id"])
    return hits.groupBy("dbid", "sql_id").agg(F.count(F.lit(1)).alias("samples"))


STATEMENT_INVOLVEMENT_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity_samples),
st AS (SELECT DISTINCT dbid, sql_id FROM statement_history)
SELECT st.dbid, st.sql_id, count(*) AS samples
FROM st JOIN s ON s.dbid = st.dbid AND (s.sql_id = st.sql_id OR s.top_level_sql_id = st.sql_id)
GROUP BY ALL
"""


def sample_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable labels: state or event, wait class or CPU, blocking status decoded, NULL-safe comparisons."""
    s = _samples(spark, base_dir, ["session_state", "event", "wait_class", "blocking_session_status",
                                   "blocking_session", "top_level_sql_id", "sql_id"])
    status = (F.when(F.col("blocking_session_status") == "VALID", "blocked")
              .when(F.col("blocking_session_status").isin("NO HOLDER", "NOT IN WAIT"), "free")
              .when(F.col("blocking_session_status").isNull(), "unknown").otherwise("other"))
    return s.select(
        "dbid", "inst_id", "sample_id", "session_id",
        F.when(F.col("session_state") == "ON CPU", "ON CPU").otherwise(F.col("event")).alias("activity"),
        F.coalesce("wait_class", F.lit("CPU")).alias("class_label"), status.alias("blocking"),
        F.nullif(F.col("top_level_sql_id"), F.col("sql_id")).alias("caller_sql_id"),
        F.col("top_level_sql_id").eqNullSafe(F.col("sql_id")).alias("is_top_level"))


SAMPLE_LABELS_SQL = """
SELECT dbid, inst_id, sample_id, session_id, CASE WHEN session_state = 'ON CPU' THEN 'ON CPU' ELSE event END AS activity,
       coalesce(wait_class, 'CPU') AS class_label,
       CASE WHEN blocking_session_status = 'VALID' THEN 'blocked'
            WHEN blocking_session_status IN ('NO HOLDER', 'NOT IN WAIT') THEN 'free'
            WHEN blocking_session_status IS NULL THEN 'unknown' ELSE 'other' END AS blocking,
       nullif(top_level_sql_id, sql_id) AS caller_sql_id, top_level_sql_id IS NOT DISTINCT FROM sql_id AS is_top_level
FROM (SELECT DISTINCT * FROM activity_samples)
"""


def module_search(spark: SparkSession, base_dir: str, pattern: str = "%batch%", owner: str = "ALL") -> DataFrame:
    """Statements whose module matches a case-insensitive pattern, optionally for one parsing schema."""
    h = read_table(spark, base_dir, "statement_history")
    cond = F.col("module").ilike(pattern)
    if owner.upper() != "ALL":
        cond = cond & F.col("parsing_schema").ilike(owner)
    return (h.where(cond).select("dbid", "parsing_schema", "module", "sql_id").distinct()
            .orderBy("dbid", "parsing_schema", "module", "sql_id"))


MODULE_SEARCH_SQL = """
SELECT DISTINCT dbid, parsing_schema, module, sql_id FROM statement_history WHERE module ILIKE '%batch%'
"""


def statement_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement intervals with calendar columns: day, hour, weekday, five-minute mark, epoch seconds, length."""
    h = read_distinct(spark, base_dir, "statement_history")
    five = F.timestamp_seconds(F.round(F.unix_seconds(F.col("begin_time").cast("timestamp")) / 300) * 300)
    return h.select(
        "dbid", "inst_id", "snap_id", "sql_id", "plan_hash_value",
        F.date_format("begin_time", "yyyy-MM-dd").alias("day"), F.hour("begin_time").alias("hour"),
        F.date_format("begin_time", "EEE").alias("weekday"), five.cast("timestamp_ntz").alias("nearest_5min"),
        F.unix_seconds(F.col("begin_time").cast("timestamp")).alias("epoch_s"),
        seconds_between("begin_time", "end_time").alias("length_s"),
        F.months_between(F.col("end_time"), F.col("begin_time")).alias("months"))


def numeric_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement volumes scaled for reading: gets in thousands and millions, time in ms and s, log and ratio."""
    h = read_distinct(spark, base_dir, "statement_history")
    return h.select(
        "dbid", "inst_id", "snap_id", "sql_id", "plan_hash_value",
        ratio_half_up("buffer_gets_delta", F.lit(1000), 1).alias("gets_k"),
        ratio_half_up("buffer_gets_delta", F.lit(1_000_000), 2).alias("gets_m"),
        F.floor(F.col("elapsed_us_delta") / 1e3).alias("elapsed_ms"),
        F.ceil(F.col("elapsed_us_delta") / 1e6).alias("elapsed_s_up"),
        F.when(F.col("buffer_gets_delta") > 0, F.log10("buffer_gets_delta")).alias("log10_gets"),
        F.greatest("cpu_us_delta", "iowait_us_delta").alias("dominant_us"),
        F.pmod("snap_id", F.lit(24)).alias("snap_mod_24"),
        F.try_divide(F.col("disk_reads_delta").cast("double"), F.col("buffer_gets_delta")).alias("read_ratio"))


NUMERIC_SCALING_SQL = """
SELECT dbid, inst_id, snap_id, sql_id, plan_hash_value,
       CAST((buffer_gets_delta * 20 + 1000) // 2000 AS DOUBLE) / 10 AS gets_k,
       CAST((buffer_gets_delta * 200 + 1000000) // 2000000 AS DOUBLE) / 100 AS gets_m, CAST(floor(elapsed_us_delta / 1e3) AS BIGINT) AS elapsed_ms,
       CAST(ceil(elapsed_us_delta / 1e6) AS BIGINT) AS elapsed_s_up,
       CASE WHEN buffer_gets_delta > 0 THEN log10(buffer_gets_delta) END AS log10_gets,
       greatest(cpu_us_delta, iowait_us_delta) AS dominant_us, snap_id % 24 AS snap_mod_24,
       CASE WHEN buffer_gets_delta <> 0 THEN CAST(disk_reads_delta AS DOUBLE) / buffer_gets_delta END AS read_ratio
FROM (SELECT DISTINCT * FROM statement_history)
"""


def _module_family(modules: pd.Series) -> pd.Series:
    """Module names folded to a family: trimmed, upper case, digits dropped."""
    return modules.str.strip().str.upper().str.replace(r"\d+", "", regex=True)


def module_families_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples per module family, the family computed by a vectorised user function."""
    family = F.pandas_udf(_module_family, "string")
    s = _samples(spark, base_dir, ["module"])
    return s.groupBy("dbid", family("module").alias("module_family")).agg(F.count(F.lit(1)).alias("samples"))


MODULE_FAMILIES_UDF_SQL = r"""
SELECT dbid, regexp_replace(upper(regexp_replace(module, '^\s+|\s+$', '', 'g')), '\d+', '', 'g') AS module_family,
       count(*) AS samples
FROM (SELECT DISTINCT * FROM activity_samples) GROUP BY ALL
"""


def _join_modules(modules: pd.Series) -> str:
    return ";".join(sorted(set(modules.dropna())))


def statement_modules_udaf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each statement's modules joined in code-point order by a grouped user aggregate.

    A grouped aggregate function sees a whole group at once; groups here are
    one statement's history rows, which stay small.
    """
    agg = F.pandas_udf(_join_modules, "string")
    h = read_table(spark, base_dir, "statement_history")
    return h.groupBy("dbid", "sql_id").agg(agg("module").alias("modules"))


STATEMENT_MODULES_UDAF_SQL = """
SELECT dbid, sql_id, coalesce(string_agg(DISTINCT module, ';' ORDER BY module), '') AS modules
FROM statement_history GROUP BY dbid, sql_id
"""


def _explode_plan_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            for depth, part in enumerate(str(r.path).split("/"), start=1):
                rows.append((r.dbid, r.sql_id, r.plan_hash_value, r.line_id, depth, int(part)))
        yield pd.DataFrame(rows, columns=["dbid", "sql_id", "plan_hash_value", "line_id", "depth", "ancestor_id"])


def plan_ancestors_udtf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (plan line, ancestor) pair, produced by a table function over the plan tree paths."""
    from fleetscope.operators.graph import plan_tree_paths

    paths = plan_tree_paths(read_distinct(spark, base_dir, "plan_lines"))
    return paths.mapInPandas(_explode_plan_paths, "dbid long, sql_id string, plan_hash_value long, line_id int, "
                                                  "depth int, ancestor_id int")


def account_last_deposit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with ``last_deposit_date`` set from their latest deposit (NULL when they have none)."""
    from fleetscope.operators.ledger import deposits

    acc = read_table(spark, base_dir, "accounts")
    last = deposits(read_table(spark, base_dir, "credit_log")).groupBy("customer_id").agg(
        F.max("created_date").alias("last_deposit_date"))
    return acc.join(last, "customer_id", "left").select(*acc.columns, "last_deposit_date")


ACCOUNT_LAST_DEPOSIT_SQL = """
SELECT a.*, (SELECT max(created_date) FROM credit_log c WHERE c.customer_id = a.customer_id
             AND c.trans_code IN ('D-MANUAL', 'D-ONLINE', 'D-CARD', 'D-WALLETA', 'D-WALLETB', 'D-WALLETC'))
            AS last_deposit_date
FROM accounts a
"""


def dangling_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects named by samples that have no segment in the extents table, with their sample counts."""
    s = _samples(spark, base_dir, ["current_obj"]).where(F.col("current_obj") > 0)
    known = read_table(spark, base_dir, "extents").select("dbid", F.col("object_id").alias("current_obj")).distinct()
    return (s.join(known, ["dbid", "current_obj"], "left_anti").groupBy("dbid", "current_obj")
            .agg(F.count(F.lit(1)).alias("samples")))


DANGLING_OBJECTS_SQL = """
SELECT dbid, current_obj, count(*) AS samples FROM (SELECT DISTINCT * FROM activity_samples) s
WHERE current_obj > 0 AND NOT EXISTS (SELECT 1 FROM extents e WHERE e.dbid = s.dbid AND e.object_id = s.current_obj)
GROUP BY ALL
"""


def session_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of each instance's newest counter snapshot with their logon, I/O counters and last sample."""
    c = read_distinct(spark, base_dir, "session_counters").where(F.col("scope") == "SESSION")
    last = c.groupBy("dbid", "inst_id").agg(F.max("snap_id").alias("snap_id"))
    cur = c.join(last, ["dbid", "inst_id", "snap_id"], "left_semi")
    key = ["dbid", "inst_id", "sid", "serial"]
    stats = cur.groupBy(*key).agg(
        F.min("logon_time").alias("logon_time"),
        *[F.max(F.when((F.col("stat_class") == "STAT") & (F.col("stat_name") == n), F.col("value"))).alias(n)
          for n in ("logical_reads", "physical_reads", "execute_count")])
    s = _samples(spark, base_dir, ["session_serial", "sample_time", "program", "module", "sql_id", "event",
                                   "session_state"])
    s = s.select(F.col("dbid"), F.col("inst_id"), F.col("session_id").alias("sid"),
                 F.col("session_serial").alias("serial"), "sample_time", "sample_id", "program", "module", "sql_id",
                 F.coalesce("event", "session_state").alias("activity"))
    latest = s.groupBy(*key).agg(F.max_by(F.struct("sample_time", "program", "module", "sql_id", "activity"),
                                          F.struct("sample_time", "sample_id")).alias("_l"))
    return stats.join(latest, key, "left").select(
        *key, "logon_time", "logical_reads", "physical_reads", "execute_count",
        F.col("_l.sample_time").alias("last_sampled"), F.col("_l.program").alias("program"),
        F.col("_l.module").alias("module"), F.col("_l.sql_id").alias("last_sql_id"),
        F.col("_l.activity").alias("last_activity"))


SESSION_OVERVIEW_SQL = """
WITH c AS (SELECT DISTINCT * FROM session_counters WHERE scope = 'SESSION'),
l AS (SELECT dbid, inst_id, max(snap_id) AS snap_id FROM c GROUP BY ALL),
st AS (SELECT dbid, inst_id, sid, serial, min(logon_time) AS logon_time,
              max(value) FILTER (WHERE stat_class = 'STAT' AND stat_name = 'logical_reads') AS logical_reads,
              max(value) FILTER (WHERE stat_class = 'STAT' AND stat_name = 'physical_reads') AS physical_reads,
              max(value) FILTER (WHERE stat_class = 'STAT' AND stat_name = 'execute_count') AS execute_count
       FROM c JOIN l USING (dbid, inst_id, snap_id) GROUP BY ALL),
s AS (SELECT dbid, inst_id, session_id AS sid, session_serial AS serial, sample_time, program, module, sql_id,
             coalesce(event, session_state) AS activity,
             row_number() OVER (PARTITION BY dbid, inst_id, session_id, session_serial
                                ORDER BY sample_time DESC, sample_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM activity_samples))
SELECT st.*, s.sample_time AS last_sampled, s.program, s.module, s.sql_id AS last_sql_id, s.activity AS last_activity
FROM st LEFT JOIN s ON s.dbid = st.dbid AND s.inst_id = st.inst_id AND s.sid = st.sid AND s.serial = st.serial
                    AND s.rn = 1
"""


#: Program names of parallel worker processes carry their role in brackets, such as "(P003)".
PARALLEL_WORKER = r"\(P[0-9]+\)"


def parallel_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per statement execution run by parallel workers: workers, instances, samples, peak memory and
    temporary space (summed over the workers sampled in the same tick)."""
    cols = ["program", "sql_id", "sql_exec_id", "sql_exec_start", "pga_allocated", "temp_space_allocated"]
    s = _samples(spark, base_dir, cols).where(F.col("program").rlike(PARALLEL_WORKER) & F.col("sql_id").isNotNull())
    key = ["dbid", "sql_id", "sql_exec_start", "sql_exec_id"]
    per_tick = s.groupBy(*key, "sample_id").agg(F.sum("pga_allocated").alias("_pga"),
                                                F.sum("temp_space_allocated").alias("_temp"))
    peaks = per_tick.groupBy(*key).agg(F.max("_pga").alias("peak_pga_bytes"), F.max("_temp").alias("peak_temp_bytes"))
    g = s.groupBy(*key).agg(F.count_distinct("inst_id", "session_id").alias("workers"),
                            F.count_distinct("inst_id").alias("instances"), F.count(F.lit(1)).alias("samples"))
    peaks = peaks.select(*[F.col(c).alias(f"_p_{c}") for c in key], "peak_pga_bytes", "peak_temp_bytes")
    on = [g[c].eqNullSafe(peaks[f"_p_{c}"]) for c in key]
    return g.join(peaks, on, "left").select(*key, "workers", "instances", "samples", "peak_pga_bytes",
                                            "peak_temp_bytes")


PARALLEL_USAGE_SQL = r"""
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM activity_samples)
           WHERE regexp_matches(program, '\(P[0-9]+\)') AND sql_id IS NOT NULL),
t AS (SELECT dbid, sql_id, sql_exec_start, sql_exec_id, sample_id, sum(pga_allocated) AS pga,
             sum(temp_space_allocated) AS temp FROM s GROUP BY ALL),
p AS (SELECT dbid, sql_id, sql_exec_start, sql_exec_id, max(pga) AS peak_pga_bytes, max(temp) AS peak_temp_bytes
      FROM t GROUP BY ALL),
g AS (SELECT dbid, sql_id, sql_exec_start, sql_exec_id, count(DISTINCT (inst_id, session_id)) AS workers,
             count(DISTINCT inst_id) AS instances, count(*) AS samples FROM s GROUP BY ALL)
SELECT g.*, CAST(p.peak_pga_bytes AS BIGINT) AS peak_pga_bytes, CAST(p.peak_temp_bytes AS BIGINT) AS peak_temp_bytes
FROM g LEFT JOIN p ON p.dbid = g.dbid AND p.sql_id = g.sql_id
     AND p.sql_exec_start IS NOT DISTINCT FROM g.sql_exec_start AND p.sql_exec_id IS NOT DISTINCT FROM g.sql_exec_id
"""


def unusually_costly_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intervals in which a statement took more than twice its own mean time, with the number of its recorded plans.

    Both the mean in the filter and the count beside the columns are correlated subqueries, which Spark turns into one aggregate
    and one join each.
    """
    history = read_distinct(spark, base_dir, "statement_history", ["elapsed_us_delta"])
    plans = read_table(spark, base_dir, "plan_lines").select("dbid", "sql_id", "plan_hash_value").distinct()
    same = (F.col("dbid") == F.col("h.dbid").outer()) & (F.col("sql_id") == F.col("h.sql_id").outer())
    mean = history.where(same).select(F.avg("elapsed_us_delta")).scalar()
    recorded = plans.where(same).select(F.count("*")).scalar()
    return history.alias("h").where(F.col("h.elapsed_us_delta") > 2 * mean).select(
        "dbid", "inst_id", "snap_id", "sql_id", "plan_hash_value", "elapsed_us_delta", recorded.alias("recorded_plans"))


UNUSUALLY_COSTLY_INTERVALS_SQL = """
WITH h AS (SELECT DISTINCT dbid, inst_id, snap_id, sql_id, plan_hash_value, elapsed_us_delta FROM statement_history),
m AS (SELECT dbid, sql_id, avg(elapsed_us_delta) AS mean FROM h GROUP BY ALL),
p AS (SELECT dbid, sql_id, count(DISTINCT plan_hash_value) AS plans FROM plan_lines GROUP BY ALL)
SELECT h.*, coalesce(plans, 0) AS recorded_plans FROM h JOIN m USING (dbid, sql_id) LEFT JOIN p USING (dbid, sql_id)
WHERE elapsed_us_delta > 2 * mean
"""
