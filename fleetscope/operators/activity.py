"""Sampled activity: where did the time go.

Each operator takes a DataFrame of session samples (one row per active
session per tick, repeated deliveries already collapsed) and returns a
report.  Counting rows estimates time: a row stands for ``period_s`` seconds.
All of them aggregate before any window, so windows only ever see grouped
rows, and totals are one-row aggregates joined back (a proven size bound of
one row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.expr import (
    cpu_label,
    event_label,
    pct_half_up,
    ratio_half_up,
    seconds_between,
    to_dt,
    ts_lit,
)
from fleetscope.session import shared_dir, stage

#: The fourteen wait-class columns of a class breakdown: output name and class.
WAIT_CLASS_COLUMNS = [
    ("user_io", "User I/O"),
    ("system_io", "System I/O"),
    ("commit", "Commit"),
    ("application", "Application"),
    ("concurrency", "Concurrency"),
    ("cluster", "Cluster"),
    ("network", "Network"),
    ("configuration", "Configuration"),
    ("other", "Other"),
    ("idle", "Idle"),
    ("administrative", "Administrative"),
    ("scheduler", "Scheduler"),
    ("queueing", "Queueing"),
]

#: The eleven execution phase flags, in reporting order.
PHASE_FLAGS = [
    "in_connection_mgmt",
    "in_parse",
    "in_hard_parse",
    "in_sql_execution",
    "in_plsql_execution",
    "in_plsql_rpc",
    "in_plsql_compilation",
    "in_java_execution",
    "in_bind",
    "in_cursor_close",
    "in_sequence_load",
]


def with_total(df: DataFrame, measure: str, total_name: str = "_total") -> DataFrame:
    """Attach the grand total of ``measure`` as a column.

    The grouped rows are checkpointed once, so the input is scanned a single
    time; the total is a one-row aggregate of them, broadcast back.
    """
    shared_dir(df.sparkSession)
    grouped = df.checkpoint(eager=True)
    total = grouped.agg(F.sum(measure).alias(total_name))
    return grouped.crossJoin(F.broadcast(total))


def in_window(samples: DataFrame, start, end, ts: str = "sample_time") -> DataFrame:
    """Rows with ``start <= ts <= end``; a range predicate the scan can push down."""
    return samples.where((F.col(ts) >= ts_lit(start)) & (F.col(ts) <= ts_lit(end)))


def window_seconds(start, end) -> int:
    return int((to_dt(end) - to_dt(start)).total_seconds())


def _distinct_execs() -> Column:
    return F.count_distinct("sql_exec_start", "sql_exec_id")


def activity_top(samples: DataFrame, by: Sequence[str] = ("sql_id", "event_label"), where: Column | None = None,
                 start="2025-06-02 00:00:00", end="2025-06-16 00:00:00", period_s: int = 10,
                 k: int = 20) -> DataFrame:
    """Top groups of sampled activity in an inclusive time window.

    Per group: samples, seconds, average active sessions over the requested
    window (1 decimal), whole-percent share of all filtered samples taken
    before the limit, first and last seen, and distinct executions.
    ``event_label`` may be used as a grouping column.
    """
    df = in_window(samples, start, end)
    if where is not None:
        df = df.where(where)
    df = df.withColumn("event_label", event_label())
    span = window_seconds(start, end)
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("sample_time").alias("first_seen"),
        F.max("sample_time").alias("last_seen"),
        _distinct_execs().alias("dist_execs"),
    )
    g = with_total(g, "samples")
    out = g.select(
        *by,
        "samples",
        (F.col("samples") * period_s).alias("seconds"),
        ratio_half_up(F.col("samples") * period_s, F.lit(span), 1).alias("aas"),
        pct_half_up("samples", "_total").cast("int").alias("pct"),
        "first_seen",
        "last_seen",
        "dist_execs",
    )
    order = [F.col("samples").desc()] + [F.col(c).asc_nulls_last() for c in by]
    return out.orderBy(*order).limit(k)


def activity_by_wait_class(samples: DataFrame, by: Sequence[str] = ("dbid", "sql_id"),
                           period_s: int = 10) -> DataFrame:
    """Seconds and share per group, and sample counts per wait class (NULL class = CPU)."""
    wc = F.col("wait_class")
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(wc.isNull()).alias("cpu")]
    aggs += [F.count_if(wc == name).alias(out) for out, name in WAIT_CLASS_COLUMNS]
    g = with_total(samples.groupBy(*by).agg(*aggs), "_rows")
    return g.select(
        *by,
        (F.col("_rows") * period_s).alias("seconds"),
        pct_half_up("_rows", "_total", 1).alias("pct"),
        "cpu",
        *[out for out, _ in WAIT_CLASS_COLUMNS],
    )


def activity_timeline(samples: DataFrame, grain: str = "hour", period_s: int = 10) -> DataFrame:
    """Seconds, AAS over the whole bucket and executions per statement, plan and bucket."""
    if grain not in ("minute", "hour"):
        raise ValueError("grain must be 'minute' or 'hour'")
    bucket_s = 60 if grain == "minute" else 3600
    g = (samples.where(F.col("sql_id").isNotNull())
         .withColumn("bucket_start", F.date_trunc(grain, "sample_time").cast("timestamp_ntz"))
         .groupBy("dbid", "sql_id", "sql_plan_hash_value", "bucket_start")
         .agg(F.count(F.lit(1)).alias("_rows"), _distinct_execs().alias("execs")))
    return g.select(
        "dbid", "sql_id", "sql_plan_hash_value", "bucket_start",
        (F.col("_rows") * period_s).alias("seconds"),
        ratio_half_up(F.col("_rows") * period_s, F.lit(bucket_s), 2).alias("aas"),
        "execs",
    )


def phase_label(mode: str = "combination", flags: Sequence[str] = PHASE_FLAGS) -> Column:
    """Names of the set phase flags (without ``in_``), or the first set one; ``none`` if no flag is set."""
    names = [F.when(F.col(f), F.lit(f[3:] if f.startswith("in_") else f)) for f in flags]
    if mode == "combination":
        joined = F.concat_ws(", ", *names)
        return F.when(joined == "", F.lit("none")).otherwise(joined)
    if mode == "first":
        return F.coalesce(*names, F.lit("none"))
    raise ValueError("mode must be 'combination' or 'first'")


def activity_by_phase(samples: DataFrame, mode: str = "combination", period_s: int = 10) -> DataFrame:
    """Samples, seconds and share of the database per phase combination."""
    g = samples.groupBy("dbid", phase_label(mode).alias("phases")).agg(F.count(F.lit(1)).alias("samples"))
    db_total = F.sum("samples").over(Window.partitionBy("dbid"))
    return g.select("dbid", "phases", "samples", (F.col("samples") * period_s).alias("seconds"),
                    pct_half_up("samples", db_total, 1).alias("pct"))


#: Groupings of the combined activity profile, in report order.
PROFILE_GROUPINGS = [
    ("sql_id",),
    ("event_label",),
    ("user_id",),
    ("module",),
    ("sql_id", "event_label"),
    ("program",),
    ("current_obj",),
]


def activity_profiles(samples: DataFrame, start="2025-06-02 00:00:00", end="2025-06-16 00:00:00",
                      groupings: Sequence[Sequence[str]] = PROFILE_GROUPINGS, k: int = 10,
                      tick_s: int = 10) -> DataFrame:
    """Several top-k lists from one pass over the samples.

    Every sample is expanded into one (grouping, value) pair per grouping and
    all lists are counted by a single aggregation.  AAS divides by all ticks of
    the window, idle ones included.
    """
    df = in_window(samples, start, end).withColumn("event_label", event_label())
    ticks = window_seconds(start, end) // tick_s
    pairs = []
    for cols in groupings:
        text = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        pairs.append(F.struct(F.lit(", ".join(cols)).alias("grouping"), text.alias("value")))
    g = (df.select(F.explode(F.array(*pairs)).alias("p"))
         .groupBy("p.grouping", "p.value").agg(F.count(F.lit(1)).alias("samples")))
    w = Window.partitionBy("grouping").orderBy(F.col("samples").desc(), F.col("value").asc_nulls_last())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("grouping", F.col("rank").cast("int").alias("rank"), "value", "samples",
                         ratio_half_up("samples", F.lit(ticks), 2).alias("aas"))


def activity_resource_rates(samples: DataFrame, by: Sequence[str] = ("dbid", "inst_id", "sql_id"),
                            floor_pct: float = 0.0) -> DataFrame:
    """Database and CPU load as percent of one session, I/O rates over the observed span, peak memory."""
    ticks = samples.select("dbid", "inst_id", "sample_id").distinct().agg(F.count(F.lit(1)).alias("_ticks"))
    dt = F.col("delta_time_us")

    def share(c: str) -> Column:
        return F.coalesce(F.when(dt > 0, F.col(c).cast("double") / dt), F.lit(0.0))

    g = samples.groupBy(*by).agg(
        F.sum(share("delta_db_time_us")).alias("_db"),
        F.sum(share("delta_cpu_time_us")).alias("_cpu"),
        F.min("sample_time").alias("_first"),
        F.max("sample_time").alias("_last"),
        F.sum("delta_read_io_requests").alias("_rreq"),
        F.sum("delta_write_io_requests").alias("_wreq"),
        F.sum("delta_read_io_bytes").alias("_rbytes"),
        F.max("pga_allocated").alias("max_pga"),
        F.max("temp_space_allocated").alias("max_temp"),
    ).crossJoin(F.broadcast(ticks))
    span = F.greatest(seconds_between("_first", "_last"), F.lit(1.0))
    out = g.select(
        *by,
        (F.lit(100.0) * F.col("_db") / F.col("_ticks")).alias("db_pct"),
        (F.lit(100.0) * F.col("_cpu") / F.col("_ticks")).alias("cpu_pct"),
        span.alias("span_s"),
        (F.col("_rreq") / span).alias("read_iops"),
        (F.col("_wreq") / span).alias("write_iops"),
        (F.col("_rbytes") / F.lit(1e6) / span).alias("read_mbps"),
        "max_pga",
        "max_temp",
    )
    return out.where(F.col("db_pct") >= F.lit(floor_pct))


def latest_activity(samples: DataFrame) -> DataFrame:
    """Sessions in each instance's newest sampled tick, with execution age and I/O rates."""
    newest = samples.groupBy("dbid", "inst_id").agg(F.max("sample_id").alias("sample_id"))
    cur = samples.join(newest, ["dbid", "inst_id", "sample_id"], "left_semi")
    secs = F.col("delta_time_us") / F.lit(1e6)
    valid = F.col("delta_time_us").isNotNull() & (F.col("delta_time_us") != 0)
    return cur.select(
        "dbid", "inst_id", "sample_id", "sample_time", "session_id", "session_serial", "sql_id",
        event_label().alias("event_label"),
        seconds_between("sql_exec_start", "sample_time").alias("exec_age_s"),
        F.when(valid, F.col("delta_read_io_requests") / secs).alias("read_iops"),
        F.when(valid, F.col("delta_read_io_bytes") / F.lit(1e6) / secs).alias("read_mbps"),
    )


def memory_peaks(samples: DataFrame, k: int = 10) -> DataFrame:
    """Ticks with the most process memory, with temporary space and session count."""
    g = samples.groupBy("dbid", "inst_id", "sample_id").agg(
        F.min("sample_time").alias("sample_time"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pga_allocated").alias("pga_bytes"),
        F.sum("temp_space_allocated").alias("temp_bytes"),
    )
    return g.orderBy(F.col("pga_bytes").desc(), "dbid", "inst_id", "sample_id").limit(k)


def sampling_drift(samples: DataFrame) -> DataFrame:
    """Gap in seconds and missed tick count between consecutive sampled ticks of each instance."""
    from fleetscope.operators.ranges import asof_bracket

    ticks = stage(samples.groupBy("dbid", "inst_id", "sample_id").agg(F.min("sample_time").alias("sample_time")))
    # The previous tick is an as-of lookup split by (instance, tick range), not a
    # window over an instance's whole history.
    prev = asof_bracket(ticks.select("dbid", "inst_id", "sample_id"),
                        ticks.select("dbid", "inst_id", "sample_id", F.col("sample_id").alias("_id")),
                        ["dbid", "inst_id"], "sample_id", "sample_id", "_id", bin_width=100_000, want_next=False)
    t = (ticks.join(prev.select("dbid", "inst_id", "sample_id", F.col("prev_id").alias("prev_sample_id")),
                    ["dbid", "inst_id", "sample_id"])
         .where(F.col("prev_sample_id").isNotNull())
         .join(ticks.select("dbid", "inst_id", F.col("sample_id").alias("prev_sample_id"),
                            F.col("sample_time").alias("_prev_time")), ["dbid", "inst_id", "prev_sample_id"]))
    return t.select("dbid", "inst_id", "sample_id", "sample_time", "prev_sample_id",
                    seconds_between("_prev_time", "sample_time").alias("gap_s"),
                    (F.col("sample_id") - F.col("prev_sample_id") - 1).alias("missed"))


def first_pair_per_object(extents: DataFrame) -> DataFrame:
    """Owner and segment name per (dbid, object_id): the smallest pair when several."""
    return (extents.groupBy("dbid", "object_id")
            .agg(F.min(F.struct("owner", "segment_name")).alias("_s"))
            .select("dbid", "object_id", F.col("_s.owner").alias("owner"),
                    F.col("_s.segment_name").alias("segment_name")))


def block_rereads(samples: DataFrame, extents: DataFrame) -> DataFrame:
    """Objects whose blocks appear in more than one read sample, with all samples of those blocks.

    Samples are first counted per (block, object), so a hot block never lands
    whole in one task; the per-block total is a window over those few rows.
    """
    reads = samples.where((F.col("session_state") == "WAITING") & (F.col("wait_class") == "User I/O")
                          & (F.col("current_block") > 0))
    per = reads.groupBy("dbid", "current_file", "current_block", "current_obj").agg(F.count(F.lit(1)).alias("_n"))
    per = per.withColumn("_block_n", F.sum("_n").over(Window.partitionBy("dbid", "current_file", "current_block")))
    hot = per.where(F.col("_block_n") > 1)
    g = hot.groupBy("dbid", "current_obj").agg(
        F.count_distinct("current_file", "current_block").alias("blocks"),
        F.sum("_n").alias("samples"))
    names = first_pair_per_object(extents).withColumnRenamed("object_id", "current_obj")
    return g.join(names, ["dbid", "current_obj"], "left").select(
        "dbid", "current_obj", "owner", "segment_name", "blocks", "samples")


def occupancy_profile(samples: DataFrame, tick_s: int = 10) -> DataFrame:
    """Share of an instance's ticks each wait event occupied, total time, episodes and time per episode.

    An episode starts at every sample whose session was not on the same event
    in the previous tick; counting those starts with an anti join keeps long
    episodes of one session from concentrating in one task.
    """
    inst = samples.groupBy("dbid", "inst_id").agg(F.count_distinct("sample_id").alias("_inst_ticks"))
    ev = samples.where(F.col("event").isNotNull()).select(
        "dbid", "inst_id", "event", "session_id", "session_serial", "sample_id")
    prev = ev.select("dbid", "inst_id", "event", "session_id", "session_serial",
                     (F.col("sample_id") + 1).alias("sample_id"))
    keys = ["dbid", "inst_id", "event", "session_id", "session_serial", "sample_id"]
    starts = (ev.join(prev, keys, "left_anti").groupBy("dbid", "inst_id", "event")
              .agg(F.count(F.lit(1)).alias("episodes")))
    g = ev.groupBy("dbid", "inst_id", "event").agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct("sample_id").alias("ticks"))
    g = g.join(inst, ["dbid", "inst_id"]).join(starts, ["dbid", "inst_id", "event"])
    share = F.col("ticks") / F.col("_inst_ticks")
    return g.select(
        "dbid", "inst_id", "event", "samples", "ticks",
        share.alias("share"),
        ((F.col("_inst_ticks") * tick_s).cast("double") * share).alias("total_s"),
        "episodes",
        (F.col("samples") * tick_s / F.col("episodes")).alias("mean_episode_s"),
    )


def top_k_with_members(samples: DataFrame, k: int = 5, m: int = 5) -> DataFrame:
    """The k busiest statements of each database, each with its m busiest sessions in order.

    Samples are counted once per (statement, session); statement totals and
    both rankings come from that aggregate, so the samples are read once.
    """
    df = samples.where(F.col("sql_id").isNotNull())
    sess = df.groupBy("dbid", "sql_id", "inst_id", "session_id").agg(F.count(F.lit(1)).alias("session_samples"))
    stmts = sess.groupBy("dbid", "sql_id").agg(F.sum("session_samples").alias("sql_samples"))
    ws = Window.partitionBy("dbid").orderBy(F.col("sql_samples").desc(), "sql_id")
    stmts = stmts.withColumn("sql_rank", F.row_number().over(ws)).where(F.col("sql_rank") <= k)
    wm = Window.partitionBy("dbid", "sql_id").orderBy(F.col("session_samples").desc(), "inst_id", "session_id")
    ranked = (sess.join(stmts, ["dbid", "sql_id"])
              .withColumn("session_rank", F.row_number().over(wm)).where(F.col("session_rank") <= m))
    return ranked.select(
        "dbid", F.col("sql_rank").cast("int").alias("sql_rank"),
        F.col("session_rank").cast("int").alias("session_rank"),
        "sql_id", "sql_samples", "inst_id", "session_id", "session_samples")


def active_sessions(samples: DataFrame) -> DataFrame:
    """Drop idle waits; label CPU rows ``ON CPU`` and clear their wait parameters."""
    df = samples.where(F.col("wait_class").isNull() | (F.col("wait_class") != "Idle"))
    on_cpu = F.col("session_state") == "ON CPU"

    def keep(c: str) -> Column:
        return F.when(~on_cpu | F.col("session_state").isNull(), F.col(c))

    return df.select(
        "dbid", "inst_id", "sample_id", "session_id",
        F.when(on_cpu, F.lit("ON CPU")).otherwise(F.col("event")).alias("state_label"),
        keep("event").alias("event"), keep("p1").alias("p1"), keep("p2").alias("p2"), keep("p3").alias("p3"),
        "sql_id", "time_waited_us")


def program_family(program: str = "program", session_type: str = "session_type") -> Column:
    """Fold a program name into its family.

    Background and worker processes keep their bracketed role, client programs
    lose the host after the last ``@`` that precedes a bracket, and digits
    become ``n``.
    """
    p = F.col(program)
    worker = (F.col(session_type) == "BACKGROUND") | p.rlike(r"\((P|J)[0-9]+\)")
    bracket = F.when(F.instr(p, "(") > 0, F.expr(f"substring({program}, instr({program}, '('))")).otherwise(p)
    host = F.regexp_extract(p, r"(?s)^(.*)@.*\(", 1)
    client = F.concat(F.lit("("), F.when(p.rlike(r"(?s)@.*\("), host).otherwise(p), F.lit(")"))
    fam = F.when(worker, bracket).otherwise(client)
    return F.when(p.isNotNull(), F.translate(fam, "0123456789", "nnnnnnnnnn"))


def program_families(samples: DataFrame) -> DataFrame:
    """Samples and distinct program names per database and program family."""
    return (samples.withColumn("family", program_family())
            .groupBy("dbid", "family")
            .agg(F.count(F.lit(1)).alias("samples"), F.count_distinct("program").alias("programs")))


def statement_bottlenecks(samples: DataFrame, ranks: int = 14, share_pct: int = 10) -> DataFrame:
    """Events above ``share_pct`` percent of a busy statement's samples, with the object it touched most."""
    df = samples.where(F.col("sql_id").isNotNull()).withColumn("event_label", cpu_label())
    # The small (statement, event, object) count table feeds every later step; it is staged once so the
    # samples are scanned a single time.
    per_obj = df.groupBy("sql_id", "event_label", "current_obj").agg(F.count(F.lit(1)).alias("_n"))
    shared_dir(df.sparkSession)
    per_obj = per_obj.checkpoint(eager=True)
    per_event = per_obj.groupBy("sql_id", "event_label").agg(F.sum("_n").alias("event_samples"))
    stmt = per_event.groupBy("sql_id").agg(F.sum("event_samples").alias("stmt_samples"))
    # The top dense ranks are the largest distinct counts: a distributed top-k,
    # then a window over at most ``ranks`` rows.
    levels = (stmt.select("stmt_samples").distinct().orderBy(F.col("stmt_samples").desc()).limit(ranks)
              .withColumn("sql_rank", F.row_number().over(Window.orderBy(F.col("stmt_samples").desc()))))
    stmt = stmt.join(F.broadcast(levels), "stmt_samples")
    ev = per_event.join(stmt, "sql_id").where(F.col("event_samples") * 100 > F.col("stmt_samples") * share_pct)
    obj_total = (per_obj.where(F.col("current_obj") > 1).groupBy("sql_id", "current_obj")
                 .agg(F.sum("_n").alias("_obj_n")))
    cand = (per_obj.where(F.col("current_obj") > 1).select("sql_id", "event_label", "current_obj")
            .join(obj_total, ["sql_id", "current_obj"]))
    best = cand.groupBy("sql_id", "event_label").agg(
        F.max(F.struct(F.col("_obj_n"), (-F.col("current_obj")).alias("_neg"))).alias("_b"))
    best = best.select("sql_id", "event_label", (-F.col("_b._neg")).alias("top_obj"))
    return ev.join(best, ["sql_id", "event_label"], "left").select(
        "sql_id", "event_label", F.col("sql_rank").cast("int").alias("sql_rank"), "stmt_samples",
        "event_samples", F.floor(F.col("event_samples") * 100 / F.col("stmt_samples")).cast("int").alias("pct"),
        "top_obj")


def daily_top_statements(samples: DataFrame, history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per day, statement groups with at least ``min_share`` of foreground time, days seen and cost per execution."""
    keys = ["dbid", "sql_id", "sql_plan_hash_value", "top_level_sql_id"]
    fg = samples.where(F.col("session_type") == "FOREGROUND").withColumn("day", F.to_date("sample_time"))
    g = fg.groupBy("dbid", "day", *keys[1:]).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("session_state") == "ON CPU").alias("cpu_samples"),
        F.count_if(F.col("wait_class") == "User I/O").alias("io_samples"))
    day_total = F.sum("samples").over(Window.partitionBy("dbid", "day"))
    seen = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    g = g.withColumn("share", F.col("samples") / day_total).withColumn("days_seen", seen)
    g = g.where(F.col("share") >= min_share)
    cost = (history.withColumn("day", F.to_date("begin_time"))
            .groupBy("dbid", "day", "sql_id", "plan_hash_value")
            .agg(F.sum("elapsed_us_delta").alias("_ela"), F.sum("executions_delta").alias("_ex"))
            .withColumnRenamed("plan_hash_value", "sql_plan_hash_value"))
    out = g.join(cost, ["dbid", "day", "sql_id", "sql_plan_hash_value"], "left")
    return out.select("dbid", "day", "sql_id", "sql_plan_hash_value", "top_level_sql_id", "samples",
                      "cpu_samples", "io_samples", "share", F.col("days_seen").cast("long").alias("days_seen"),
                      F.when(F.col("_ex") > 0, F.col("_ela") / F.col("_ex")).alias("ela_us_per_exec"))


def partition_skew_by_day(samples: DataFrame, first_day: str = "2025-06-02", last_day: str = "2025-06-15") -> DataFrame:
    """Rows per day relative to the fullest day; every day of the range listed, empty ones as 0."""
    spine = (samples.sparkSession.range(1)
             .select(F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day")))
    counts = samples.groupBy(F.to_date("sample_time").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    per_day = spine.join(counts, "day", "left").select("day", F.coalesce("rows", F.lit(0)).alias("rows"))
    # One row per day: the maximum is a window over that short list.
    top = F.max("rows").over(Window.partitionBy())
    return per_day.select("day", "rows", F.coalesce(ratio_half_up("rows", top, 2), F.lit(0.0)).alias("rel"))


def distinct_per_day_approx(samples: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact rows and approximate distinct statements, sessions and objects per database and day.

    The sketches are exact for a hundred values and more, and then off by about 0.8% at ``lg_k`` 14.
    """
    from fleetscope.operators.audits import sketchable

    def distinct(column: Column, kind: str) -> Column:
        value = sketchable(T.StringType() if kind == "text" else T.LongType(), column)
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0).cast("long"))

    return samples.groupBy("dbid", F.to_date("sample_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), distinct(F.col("sql_id"), "text").alias("sql_ids"),
        distinct(F.concat_ws(":", "inst_id", "session_id", "session_serial"), "text").alias("sessions"),
        distinct(F.col("current_obj"), "number").alias("objects"))
