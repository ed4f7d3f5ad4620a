"""Log and trace jobs over collected text lines ``(file, line_no, text)``.

A header line applies to the lines after it.  One file may hold a large share
of all lines, so nothing is windowed over a whole file: "the nearest header
before this line" is an as-of lookup split by (file, line range), running
counts use the same binning, and line-pair rules (a marker and the line after
it, consecutive samples) are joins on ``line_no + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.expr import seconds_between, ts_lit
from fleetscope.operators.ranges import asof_bracket, count_preceding
from fleetscope.session import shared_dir

#: Lines per bin of the as-of lookups and running counts over a file.
LINE_BIN = 50_000

ISO_LINE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}[+-]\d{2}:\d{2}$"
CLASSIC_LINE = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                r"\d{2} \d{2}:\d{2}:\d{2} \d{4}$")
STACK_MARKER = "----- stack sample -----"
#: English month abbreviations of the classic timestamp lines, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _stage(df: DataFrame) -> DataFrame:
    """Checkpoint a subset that several lookups read, to the session's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def line_time(text: Column) -> Column:
    """Time of a timestamp line as UTC wall time, NULL for other lines."""
    t = strip_blanks(text)
    # Built from the written fields (NULL when they are no valid time) and moved
    # by the written offset, so the session's time zone plays no part.

    def part(start: int, length: int):
        return F.substring(t, start, length).cast("int")

    secs = F.concat_ws(".", F.substring(t, 18, 2), F.substring(t, 21, 6)).cast("decimal(8,6)")
    wall = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), secs)
    sign = F.when(F.substring(t, 27, 1) == "-", F.lit(1)).otherwise(F.lit(-1))
    iso = wall + F.make_dt_interval(mins=sign * (part(28, 2) * 60 + part(31, 2)))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(t, 5, 3)).cast("int")
    classic = F.try_make_timestamp_ntz(part(21, 4), month, part(9, 2), part(12, 2), part(15, 2),
                                       part(18, 2).cast("decimal(8,6)"))
    return F.when(t.rlike(ISO_LINE), iso).when(t.rlike(CLASSIC_LINE), classic)


def with_line_time(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_ts", line_time(F.col("text")))


def _nearest_before(points: DataFrame, marks: DataFrame, keys, out: str) -> DataFrame:
    """Add ``out``: the line number of the nearest mark strictly before each point, in the same file."""
    b = asof_bracket(points, marks.select(*keys, "line_no", F.col("line_no").alias("_mark_no")), keys, "line_no",
                     "line_no", "_mark_no", bin_width=LINE_BIN, want_next=False)
    return b.drop("next_id", "has_marks").withColumnRenamed("prev_id", out)


def uptime_from_logs(lines: DataFrame, as_of: str, startup_prefix: str = "Starting engine instance") -> DataFrame:
    """Each instance start: when it went down, minutes down and days it then stayed up.

    The two timestamp lines before a startup line give the shutdown and start
    times; the next startup's shutdown time (or ``as_of``) ends the uptime.
    """
    logs = with_line_time(lines.where(F.col("file").endswith(".log")))
    # The few timestamp and startup lines are staged once; every lookup below reads them.
    stamps = _stage(logs.where(F.col("line_ts").isNotNull()).select("file", "line_no", "line_ts"))
    starts = _stage(logs.where(F.col("text").startswith(startup_prefix)).select("file", "line_no"))
    up = _nearest_before(starts, stamps, ["file"], "_up_line")
    down = _nearest_before(up.select("file", F.col("_up_line").alias("line_no")).distinct(), stamps, ["file"],
                           "_down_line").withColumnRenamed("line_no", "_up_line")
    times = stamps.select("file", F.col("line_no").alias("_l"), F.col("line_ts").alias("_ts"))
    s = (up.join(down, ["file", "_up_line"])
         .join(times.withColumnsRenamed({"_l": "_up_line", "_ts": "up_at"}), ["file", "_up_line"])
         .join(times.withColumnsRenamed({"_l": "_down_line", "_ts": "down_at"}), ["file", "_down_line"])
         .select("file", "line_no", "down_at", "up_at"))
    following = asof_bracket(s.select("file", "line_no"), s.select("file", "line_no", F.col("line_no").alias("_n")),
                             ["file"], "line_no", "line_no", "_n", bin_width=LINE_BIN)
    nxt = following.select("file", "line_no", F.col("next_id").alias("_next_line"))
    s = (s.join(nxt, ["file", "line_no"])
         .join(s.select("file", F.col("line_no").alias("_next_line"), F.col("down_at").alias("_next_down")),
               ["file", "_next_line"], "left"))
    end = F.coalesce(F.col("_next_down"), ts_lit(as_of))
    return s.select("file", "line_no", "down_at", "up_at",
                    (seconds_between("down_at", "up_at") / F.lit(60.0)).alias("minutes_down"),
                    (seconds_between("up_at", end) / F.lit(86400.0)).alias("days_up"))


METRIC_LINE = r"^metric (\S+) obj=(\S+) value=(.*)$"


def metrics_from_logs(lines: DataFrame) -> DataFrame:
    """Metric readings with the time of the latest header line before them, and deltas per metric and object."""
    t = with_line_time(lines)
    stamps = _stage(t.where(F.col("line_ts").isNotNull()).select("file", "line_no", "line_ts"))
    m = t.where(F.col("text").rlike(METRIC_LINE)).select(
        "file", "line_no", F.regexp_extract("text", METRIC_LINE, 1).alias("metric"),
        F.regexp_extract("text", METRIC_LINE, 2).alias("obj"),
        F.regexp_extract("text", METRIC_LINE, 3).try_cast("double").alias("value"))
    m = _stage(m)
    headed = _nearest_before(m, stamps, ["file"], "_head").join(
        stamps.select("file", F.col("line_no").alias("_head"), F.col("line_ts").alias("ts")), ["file", "_head"], "left")
    prev = _nearest_before(m.select("file", "metric", "obj", "line_no"), m, ["file", "metric", "obj"], "_prev")
    prev_value = m.select("file", "metric", "obj", F.col("line_no").alias("_prev"), F.col("value").alias("_pv"))
    out = (headed.join(prev, ["file", "metric", "obj", "line_no"])
           .join(prev_value, ["file", "metric", "obj", "_prev"], "left"))
    return out.select("file", "line_no", "ts", "metric", "obj", "value", (F.col("value") - F.col("_pv")).alias("delta"))


ERROR_LINE = r"^DBX-\d{5}:"


def error_extract(lines: DataFrame, marker: str = "Errors in file") -> DataFrame:
    """Error lines, plus the line right after each marker line when it is not itself an error."""
    is_match = F.col("text").rlike(ERROR_LINE)
    matches = lines.where(is_match).select("file", "line_no", F.lit("match").alias("kind"), "text")
    markers = lines.where(F.col("text").startswith(marker)).select("file", (F.col("line_no") + 1).alias("line_no"))
    after = (lines.join(markers.distinct(), ["file", "line_no"], "left_semi").where(~is_match)
             .select("file", "line_no", F.lit("after_marker").alias("kind"), "text"))
    return matches.unionByName(after)


def text_search(lines: DataFrame, needle: str) -> DataFrame:
    """Lines containing ``needle``, case ignored."""
    return lines.where(F.lower("text").contains(needle.lower())).select("file", "line_no", "text")


def stack_samples(lines: DataFrame, marker: str = STACK_MARKER) -> DataFrame:
    """Sampled call stacks of trace files: one row per sample with its frames in file order.

    A sample is the lines after a marker up to the next marker; frames lose
    their ``+0x`` offset and surrounding blanks, and blank lines are skipped.
    A line's sample number is the count of markers up to it, a running count
    split by (file, line range).  Samples are numbered 1, 2, ... per file.
    """
    trc = lines.where(F.col("file").endswith(".trc")).withColumn("_is_marker", strip_blanks(F.col("text")) == marker)
    markers = trc.where("_is_marker").select("file", "line_no")
    t = trc.join(markers.select("file").distinct(), "file", "left_semi")
    numbered = count_preceding(markers, t.select("file", "line_no", "text", "_is_marker"), ["file"], "line_no",
                               strict=False, bin_width=LINE_BIN, out="sample_no")
    frames = numbered.where(~F.col("_is_marker") & (F.col("sample_no") > 0)).withColumn(
        "frame", strip_blanks(F.regexp_replace("text", r"\+0x\S*", ""))).where(F.col("frame") != "")
    samples = numbered.where(F.col("_is_marker")).select("file", "sample_no")
    grouped = frames.groupBy("file", "sample_no").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "frame"))).alias("_f"))
    return samples.join(grouped, ["file", "sample_no"], "left").select(
        "file", "sample_no", F.coalesce(F.col("_f.frame"), F.array().cast("array<string>")).alias("frames"))


def common_prefix_len(a: Column, b: Column) -> Column:
    """Length of the common leading run of two arrays."""
    idx = F.sequence(F.lit(1), F.greatest(F.least(F.size(a), F.size(b)), F.lit(1)))
    diff = F.filter(idx, lambda i: (i > F.least(F.size(a), F.size(b))) | (F.element_at(a, i) != F.element_at(b, i)))
    return F.when(F.least(F.size(a), F.size(b)) == 0, F.lit(0)).otherwise(
        F.coalesce(F.array_min(diff) - 1, F.least(F.size(a), F.size(b))))


def stack_profile(lines: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent call stacks (outermost frame first) after removing the frames common to all samples."""
    s = _stage(stack_samples(lines).select(F.reverse("frames").alias("frames")))
    bounds = s.agg(F.min("frames").alias("_lo"), F.max("frames").alias("_hi"), F.count(F.lit(1)).alias("_all"))
    bounds = bounds.select("_all", F.slice("_lo", 1, F.greatest(common_prefix_len(F.col("_lo"), F.col("_hi")),
                                                                 F.lit(0))).alias("_common"))
    j = s.crossJoin(F.broadcast(bounds))
    rest = F.slice("frames", F.size("_common") + 1, F.greatest(F.size("frames") - F.size("_common"), F.lit(0)))
    stacks = j.select(F.array_join(rest, ";").alias("stack"), F.array_join("_common", ";").alias("common"), "_all")
    g = stacks.groupBy("stack", "common", "_all").agg(F.count(F.lit(1)).alias("samples"))
    return g.orderBy(F.col("samples").desc(), "stack").limit(k).select(
        "stack", "samples", (F.lit(100.0) * F.col("samples") / F.col("_all")).alias("pct"), "common")


def collapse_runs(lines: DataFrame) -> DataFrame:
    """Consecutive identical call stacks per trace file, in time order.

    A sample starts a run when the sample before it (``sample_no - 1``, a
    join) has another stack; the run number is the running count of starts.
    """
    s = _stage(stack_samples(lines).select("file", "sample_no", F.array_join("frames", ";").alias("stack")))
    before = s.select("file", (F.col("sample_no") + 1).alias("sample_no"), F.col("stack").alias("_prev"))
    flagged = s.join(before, ["file", "sample_no"], "left").withColumn(
        "_new", F.col("_prev").isNull() | (F.col("_prev") != F.col("stack")))
    starts = flagged.where("_new").select("file", "sample_no")
    runs = count_preceding(starts, flagged.select("file", "sample_no", "stack"), ["file"], "sample_no",
                           strict=False, bin_width=LINE_BIN, out="run_no")
    return runs.groupBy("file", "run_no", "stack").agg(F.count(F.lit(1)).alias("samples")).select(
        "file", F.col("run_no").cast("int").alias("run_no"), "stack", "samples")


SETTING_LINE = r"ALTER SYSTEM SET (\S+?)=(\S+)"


def config_drift(lines: DataFrame) -> DataFrame:
    """Settings whose running value differs from the first value recorded for them.

    Settings changes are read from completed ``ALTER SYSTEM SET name=value``
    lines of each log; the first value seen is the stored one, the last the
    running one.  Also reports how many times the setting changed.
    """
    s = lines.where(F.col("file").endswith(".log") & F.col("text").rlike(SETTING_LINE)).select(
        "file", "line_no", F.regexp_extract("text", SETTING_LINE, 1).alias("setting"),
        F.regexp_extract("text", SETTING_LINE, 2).alias("value"))
    g = s.groupBy("file", "setting").agg(
        F.min_by("value", "line_no").alias("stored_value"), F.max_by("value", "line_no").alias("running_value"),
        F.count(F.lit(1)).alias("changes"), F.max("line_no").alias("last_line_no"))
    return g.where(F.col("stored_value") != F.col("running_value"))
