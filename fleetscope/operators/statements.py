"""Statement history and recorded execution plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.expr import cpu_label, seconds_between, ts_lit

SNAPSHOT = ["dbid", "inst_id", "snap_id"]


def statement_rates(history: DataFrame, start: str, end: str) -> DataFrame:
    """Cost per execution and per second for every statement interval wholly inside the window."""
    h = history.where((F.col("begin_time") >= ts_lit(start)) & (F.col("end_time") <= ts_lit(end)))
    iv = seconds_between("begin_time", "end_time")
    ex = F.col("executions_delta")

    def per_exec(c):
        return F.when(ex != 0, F.col(c) / ex)

    def per_s(c):
        return F.try_divide(F.col(c).cast("double"), iv)

    return h.select(
        "dbid", "inst_id", "snap_id", "sql_id", "plan_hash_value", iv.alias("interval_s"),
        ex.alias("executions"), per_exec("elapsed_us_delta").alias("ela_us_per_exec"),
        per_exec("cpu_us_delta").alias("cpu_us_per_exec"), per_exec("buffer_gets_delta").alias("gets_per_exec"),
        per_exec("disk_reads_delta").alias("reads_per_exec"), per_exec("rows_processed_delta").alias("rows_per_exec"),
        per_s("executions_delta").alias("execs_per_s"), per_s("elapsed_us_delta").alias("ela_us_per_s"),
        per_s("buffer_gets_delta").alias("gets_per_s"))


#: Leaderboard metrics: output column and ranked measure.
LEADERBOARD = [("gets_sql", "buffer_gets_delta"), ("cpu_sql", "cpu_us_delta"),
               ("elapsed_sql", "elapsed_us_delta"), ("execs_sql", "executions_delta")]


def statement_leaderboard(history: DataFrame, k: int = 5,
                          metrics: Sequence[tuple[str, str]] = LEADERBOARD) -> DataFrame:
    """Per snapshot and dense rank 1..k, the statement at that rank for each metric (greatest id on ties)."""
    ranked = history.select(
        *SNAPSHOT, "sql_id",
        *[F.dense_rank().over(Window.partitionBy(*SNAPSHOT).orderBy(F.col(m).desc())).alias(f"_r_{o}")
          for o, m in metrics])
    long = ranked.select(*SNAPSHOT, "sql_id", F.explode(F.array(*[
        F.struct(F.lit(o).alias("metric"), F.col(f"_r_{o}").alias("rnk")) for o, _ in metrics])).alias("_m"))
    long = long.where(F.col("_m.rnk") <= k)
    return long.groupBy(*SNAPSHOT, F.col("_m.rnk").cast("int").alias("rnk")).agg(
        *[F.max(F.when(F.col("_m.metric") == o, F.col("sql_id"))).alias(o) for o, _ in metrics])


def recurring_top_statements(history: DataFrame, k: int = 5) -> DataFrame:
    """How many of each statement's rows are in their snapshot's top k by gets, CPU or elapsed time."""
    w = Window.partitionBy(*SNAPSHOT)
    r = history.select(
        "sql_id",
        (F.dense_rank().over(w.orderBy(F.col("buffer_gets_delta").desc())) <= k).alias("_g"),
        (F.dense_rank().over(w.orderBy(F.col("cpu_us_delta").desc())) <= k).alias("_c"),
        (F.dense_rank().over(w.orderBy(F.col("elapsed_us_delta").desc())) <= k).alias("_e"))
    g = r.groupBy("sql_id").agg(F.count_if("_g").alias("top_gets"), F.count_if("_c").alias("top_cpu"),
                                F.count_if("_e").alias("top_elapsed"),
                                F.count_if(F.col("_g") | F.col("_c") | F.col("_e")).alias("top_any"))
    return g.where(F.col("top_any") > 0)


def plan_step_activity(plans: DataFrame, samples: DataFrame, period_s: int = 10) -> DataFrame:
    """Sampled time and share per plan line and event; lines never sampled stay with zero."""
    pk = ["dbid", "sql_id", "plan_hash_value"]
    s = samples.select("dbid", "sql_id", F.col("sql_plan_hash_value").alias("plan_hash_value"),
                       F.coalesce(F.col("sql_plan_line_id"), F.lit(1)).alias("line_id"),
                       cpu_label().alias("event_label"))
    s = s.join(plans.select(*pk).distinct(), pk, "left_semi")
    per = s.groupBy(*pk, "line_id", "event_label").agg(F.count(F.lit(1)).alias("samples"))
    plan_total = per.groupBy(*pk).agg(F.sum("samples").alias("_plan"))
    lines = plans.select(*pk, "line_id", "operation", "options")
    hit = lines.join(per, [*pk, "line_id"], "left").join(plan_total, pk, "left")
    samples_ = F.coalesce(F.col("samples"), F.lit(0)).cast("long")
    pct = F.when(F.col("_plan").isNull(), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * samples_ / F.col("_plan"))
    return hit.select(*pk, "line_id", "event_label", "operation", "options", samples_.alias("samples"),
                      (samples_ * period_s).alias("seconds"), pct.alias("pct"))


def plan_misestimates(plans: DataFrame) -> DataFrame:
    """Row-count misestimate ``round(1 - actual / (estimate * starts))`` and rows per start of every plan line."""
    denom = F.col("est_rows") * F.col("starts")
    mis = F.when(denom != 0, F.round(F.lit(1.0) - F.col("actual_rows") / denom)).cast("long")
    starts = F.when(F.col("starts") == 0, F.lit(1)).otherwise(F.col("starts"))
    return plans.select("dbid", "sql_id", "plan_hash_value", "line_id", "operation", "est_rows", "starts",
                        "actual_rows", mis.alias("misestimate"),
                        (F.col("actual_rows") / starts).alias("rows_per_start"))


def statement_duplication(history: DataFrame, plan_limit: int = 10, version_limit: int = 4) -> DataFrame:
    """Plans shared by many statements and statements with many plans."""
    shared = (history.groupBy("dbid", "plan_hash_value").agg(F.count_distinct("sql_id").alias("n"))
              .where(F.col("n") > plan_limit)
              .select("dbid", F.lit("shared_plan").alias("kind"), F.col("plan_hash_value").cast("string").alias("name"),
                      "n"))
    versions = (history.groupBy("dbid", "sql_id").agg(F.count_distinct("plan_hash_value").alias("n"))
                .where(F.col("n") > version_limit)
                .select("dbid", F.lit("versions").alias("kind"), F.col("sql_id").alias("name"), "n"))
    return shared.unionByName(versions)


def plans_nested(plans: DataFrame) -> DataFrame:
    """Each plan's lines as one collection ordered by line id."""
    line = F.struct("line_id", "parent_id", "operation", "options", "object_name")
    g = plans.groupBy("dbid", "sql_id", "plan_hash_value").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    return g.select("dbid", "sql_id", "plan_hash_value", F.size("lines").cast("int").alias("n_lines"), "lines")


def flatten_plans(nested: DataFrame) -> DataFrame:
    """Inverse of ``plans_nested``: one row per plan line."""
    return nested.select("dbid", "sql_id", "plan_hash_value", F.inline("lines"))


def statement_texts(history: DataFrame) -> DataFrame:
    return history.where(F.col("sql_text").isNotNull()).select("dbid", "sql_id", "sql_text").distinct()


def text_search(texts: DataFrame, needle: str) -> DataFrame:
    """Lines of each statement text containing ``needle``, case ignored, numbered from 1."""
    lines = texts.select("dbid", "sql_id", F.posexplode(F.split("sql_text", "\n", -1)).alias("_pos", "line"))
    hit = lines.where(F.lower("line").contains(needle.lower()))
    return hit.select("dbid", "sql_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "line").distinct()


def text_tokens(texts: DataFrame) -> DataFrame:
    """Tokens between single spaces with 1-based positions; a trailing space adds no token."""
    body = F.when(F.col("sql_text").endswith(" "), F.expr("substring(sql_text, 1, length(sql_text) - 1)")) \
        .otherwise(F.col("sql_text"))
    t = texts.select("dbid", "sql_id", F.posexplode(F.split(body, " ", -1)).alias("_pos", "token"))
    return t.select("dbid", "sql_id", (F.col("_pos") + 1).cast("int").alias("pos"), "token").distinct()


def statement_modules(history: DataFrame) -> DataFrame:
    """Distinct modules of each statement, sorted by code point and joined by ``;``."""
    g = history.groupBy("dbid", "sql_id").agg(F.array_sort(F.collect_set("module")).alias("_m"))
    return g.select("dbid", "sql_id", F.when(F.size("_m") > 0, F.array_join("_m", ";")).alias("modules"),
                    F.size("_m").cast("int").alias("n_modules"))
