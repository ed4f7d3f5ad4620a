"""Range joins, ordered counting and distributed numbering.

Spark has no range-join strategy, and a window over one huge partition runs
in one task.  These helpers keep such work distributed:

* a point-in-range join bins both sides on the range axis and joins on
  (key, bin), so only nearby pairs are compared;
* ordered counts and as-of lookups split each group's axis into bins, take
  running values inside a (group, bin) and add a per-bin offset computed
  from a small per-bin table;
* global row numbers come from range partitioning, per-partition counts and
  broadcast offsets (the offsets table has one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.expr import floor_div
from fleetscope.session import shared_dir


def point_in_range_join(points: DataFrame, ranges: DataFrame, keys: Sequence[str], point: str,
                        lo: str, hi: str, bin_width: int, how: str = "inner") -> DataFrame:
    """Join each point to the ranges of the same key with ``lo <= point <= hi``.

    Ranges are expanded into the bins they touch (choose ``bin_width`` near the
    typical range length); points fall into one bin.  ``how`` may be ``inner``
    or ``left``.
    """
    keys = list(keys)
    r = ranges.withColumn("_bin", F.explode(F.sequence(floor_div(lo, F.lit(bin_width)),
                                                       floor_div(hi, F.lit(bin_width)))))
    p = points.withColumn("_bin", floor_div(point, F.lit(bin_width)))
    cond = [p[k] == r[k] for k in keys] + [p["_bin"] == r["_bin"], p[point] >= r[lo], p[point] <= r[hi]]
    joined = p.join(r, cond, how)
    return joined.select(*[p[c] for c in points.columns],
                         *[r[c] for c in ranges.columns if c not in keys and c != "_bin"])


def count_preceding(events: DataFrame, queries: DataFrame, group: Sequence[str], t: str,
                    strict: bool, bin_width: int = 3_600_000_000, out: str = "n",
                    weight: str | None = None) -> DataFrame:
    """For each query row, count event rows of its group with ``e.t < q.t`` (strict) or ``<=``.

    ``t`` is a timestamp (bins of ``bin_width`` microseconds) or an integer
    position (bins of that many positions) present in both inputs.  With
    ``weight``, events add that column instead of 1 (a running sum).  Work is
    split by (group, bin), so one busy group is spread over many tasks.
    """
    group = list(group)
    q_ord, e_ord = (0, 1) if strict else (1, 0)
    qcols = [c for c in queries.columns if c not in group and c != t]
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    ev = events.select(*group, t, w.alias("_is_ev"), F.lit(e_ord).alias("_ord"),
                       *[F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in qcols])
    qs = queries.select(*group, t, F.lit(None).cast("long").alias("_is_ev"), F.lit(q_ord).alias("_ord"), *qcols)
    u = ev.unionByName(qs).withColumn("_bin", _bin_of(t, bin_width, _is_numeric(events, t)))
    per_bin = u.groupBy(*group, "_bin").agg(F.coalesce(F.sum("_is_ev"), F.lit(0)).alias("_bin_ev"))
    wb = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bin.withColumn("_offset", F.coalesce(F.sum("_bin_ev").over(wb), F.lit(0))).drop("_bin_ev")
    wl = (Window.partitionBy(*group, "_bin").orderBy(t, "_ord")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = u.withColumn("_local", F.coalesce(F.sum("_is_ev").over(wl), F.lit(0))).where(F.col("_is_ev").isNull())
    res = local.join(offsets, [*group, "_bin"])
    return res.select(*group, t, *qcols, (F.col("_offset") + F.col("_local")).cast("long").alias(out))


def _bin_of(c: str, width: int, numeric: bool = False) -> Column:
    """Bin of an ordering value: timestamps by microseconds, numbers as they are."""
    value = F.col(c) if numeric else F.unix_micros(F.col(c).cast("timestamp"))
    return floor_div(value, F.lit(width))


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))


def asof_bracket(points: DataFrame, marks: DataFrame, keys: Sequence[str], t: str, mark_t: str,
                 mark_id: str, bin_width: int = 86_400_000_000, want_next: bool = True) -> DataFrame:
    """For each point, the id of the last mark strictly before and of the first strictly after it.

    ``marks`` has ``keys``, ``mark_t`` and ``mark_id``.  Points and marks form
    one ordered stream per (key, bin); running max/min of (time, id) structs
    find the neighbours inside a bin, and a small per-bin table supplies the
    nearest mark of earlier or later bins.  ``t`` may be a timestamp (bins of
    ``bin_width`` microseconds) or an integer position (bins of that many
    positions).  Adds ``prev_id``, ``next_id`` and ``has_marks`` (the key has
    at least one mark); without ``want_next`` the forward look is skipped and
    ``next_id`` is NULL.
    """
    keys = list(keys)
    numeric = _is_numeric(points, t)
    pcols = [c for c in points.columns if c not in keys and c != t]
    m = marks.select(*keys, F.col(mark_t).alias("_t"), F.col(mark_id).alias("_mid")).distinct()
    mk = F.struct(F.col("_t").alias("t"), F.col("_mid").alias("id"))
    per_bin = (m.withColumn("_bin", _bin_of("_t", bin_width, numeric)).groupBy(*keys, "_bin")
               .agg(F.max(mk).alias("_last"), F.min(mk).alias("_first")))
    pts = points.select(*keys, F.col(t).alias("_t"), *pcols).withColumn("_bin", _bin_of("_t", bin_width, numeric))
    bins = per_bin.select(*keys, "_bin").unionByName(pts.select(*keys, "_bin")).distinct()
    bins = bins.join(per_bin, [*keys, "_bin"], "left")
    before_bins = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    # Forward looks run over a reversed order so every frame grows (a frame
    # ending at "unbounded following" is recomputed for each row).
    after_bins = Window.partitionBy(*keys).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_bin = F.min("_first").over(after_bins) if want_next else F.lit(None).cast(per_bin.schema["_first"].dataType)
    edges = bins.select(*keys, "_bin", F.max("_last").over(before_bins).alias("_prev_bin"),
                        next_bin.alias("_next_bin"),
                        F.count("_last").over(Window.partitionBy(*keys)).alias("_key_marks"))
    stream = (m.withColumn("_bin", _bin_of("_t", bin_width, numeric))
              .select(*keys, "_t", "_bin", F.lit(1).alias("_is_mark"), mk.alias("_mk"),
                      *[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in pcols])
              .unionByName(pts.select(*keys, "_t", "_bin", F.lit(0).alias("_is_mark"),
                                      F.lit(None).cast(per_bin.schema["_last"].dataType).alias("_mk"), *pcols)))
    # Marks at a point's own time are neither before nor after it: they sort
    # after the point for the backward look and before it for the forward look.
    w_back = (Window.partitionBy(*keys, "_bin").orderBy("_t", "_is_mark")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_fwd = (Window.partitionBy(*keys, "_bin").orderBy(F.col("_t").desc(), "_is_mark")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min("_mk").over(w_fwd) if want_next else F.lit(None).cast(per_bin.schema["_first"].dataType)
    local = (stream.withColumn("_b", F.max("_mk").over(w_back)).withColumn("_a", after)
             .where(F.col("_is_mark") == 0).join(edges, [*keys, "_bin"], "left"))
    return local.select(
        *keys, F.col("_t").alias(t), *pcols,
        F.coalesce(F.col("_b"), F.col("_prev_bin")).getField("id").alias("prev_id"),
        F.coalesce(F.col("_a"), F.col("_next_bin")).getField("id").alias("next_id"),
        (F.coalesce(F.col("_key_marks"), F.lit(0)) > 0).alias("has_marks"))


def global_row_number(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None,
                      out: str = "row_no", total: str | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` without a single-task window.

    ``order`` must be a total order (end it with a unique column).  Rows are
    range-partitioned on it and checkpointed, so partition membership is fixed;
    per-partition counts give each partition's offset.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offs = counts.select("_pid", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_all"))
    w = Window.partitionBy("_pid").orderBy(*cols)
    numbered = ranged.join(F.broadcast(offs), "_pid").withColumn(
        out, (F.row_number().over(w) + F.col("_off")).cast("long"))
    if total:
        numbered = numbered.withColumnRenamed("_all", total)
    return numbered.drop("_pid", "_off", "_all")


def interval_overlap_counts(intervals: DataFrame, group: Sequence[str], ident: Sequence[str], start: str, end: str,
                            bin_width: int = 3_600_000_000) -> DataFrame:
    """For each interval, the number of other intervals of its group with ``b.start < a.end`` and ``b.end > a.start``.

    No pairs are formed.  One ordered stream per (group, time bin) holds four
    rows per interval (its end, a lookup at its start, a lookup at its end,
    its start, in that order at equal times) and keeps two running counts:
    ends at or before each start lookup and starts strictly before each end
    lookup.  Their difference counts the overlaps; the interval itself and
    zero-length intervals at its instant are corrected for.  Intervals must
    not end before they start.  Returns ``group``, ``ident`` and ``overlapping``.
    """
    group, ident = list(group), list(ident)
    iv = intervals.select(*group, *ident, F.col(start).alias("_s"), F.col(end).alias("_e"))
    kinds = F.array(
        F.struct(F.col("_e").alias("t"), F.lit(0).alias("kind")),
        F.struct(F.col("_s").alias("t"), F.lit(1).alias("kind")),
        F.struct(F.col("_e").alias("t"), F.lit(2).alias("kind")),
        F.struct(F.col("_s").alias("t"), F.lit(3).alias("kind")))
    stream = iv.select(*group, *ident, F.explode(kinds).alias("_r")).select(
        *group, *ident, F.col("_r.t").alias("_t"), F.col("_r.kind").alias("_kind"))
    stream = stream.withColumn("_bin", _bin_of("_t", bin_width)) \
        .withColumn("_is_end", (F.col("_kind") == 0).cast("long")) \
        .withColumn("_is_start", (F.col("_kind") == 3).cast("long"))
    per_bin = stream.groupBy(*group, "_bin").agg(F.sum("_is_end").alias("_be"), F.sum("_is_start").alias("_bs"))
    before = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bin.select(*group, "_bin", F.coalesce(F.sum("_be").over(before), F.lit(0)).alias("_oe"),
                             F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_os"))
    run = (Window.partitionBy(*group, "_bin").orderBy("_t", "_kind")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    looked = (stream.withColumn("_ends", F.sum("_is_end").over(run)).withColumn("_starts", F.sum("_is_start").over(run))
              .where(F.col("_kind").isin(1, 2)).join(offsets, [*group, "_bin"]))
    counts = looked.groupBy(*group, *ident).agg(
        F.max(F.when(F.col("_kind") == 2, F.col("_starts") + F.col("_os"))).alias("_began_before_end"),
        F.max(F.when(F.col("_kind") == 1, F.col("_ends") + F.col("_oe"))).alias("_ended_by_start"))
    points = (iv.where(F.col("_s") == F.col("_e")).groupBy(*group, F.col("_s").alias("_pt"))
              .agg(F.count(F.lit(1)).alias("_z")))
    j = (iv.withColumn("_pt", F.when(F.col("_s") == F.col("_e"), F.col("_s")))
         .join(counts, [*group, *ident]).join(points, [*group, "_pt"], "left"))
    overlapping = (F.col("_began_before_end") - F.col("_ended_by_start") + F.coalesce(F.col("_z"), F.lit(0))
                   - F.when(F.col("_s") < F.col("_e"), 1).otherwise(0))
    return j.select(*group, *ident, overlapping.cast("long").alias("overlapping"))
