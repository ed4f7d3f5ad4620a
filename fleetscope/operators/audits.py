"""Profiling and audits: column profiles, histograms, constraints and catalog comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.expr import floor_div, ts_text, ts_lit
from fleetscope.operators.ranges import global_row_number


def value_text(dt: T.DataType, c: Column) -> Column:
    """A value as text: digits for integers, two places for decimals, timestamps to the microsecond."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return ts_text(c)
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def sketchable(dt: T.DataType, c: Column) -> Column:
    """A value in a type the HLL sketch accepts (int, bigint, string or binary), keeping distinctness."""
    if isinstance(dt, (T.IntegerType, T.LongType)):
        return c
    if isinstance(dt, T.StringType):
        # The sketch skips empty strings; a common prefix keeps them countable.
        return F.concat(F.lit("s"), c)
    if isinstance(dt, (T.ByteType, T.ShortType, T.BooleanType)):
        return c.cast("int")
    if isinstance(dt, T.BinaryType):
        return F.concat(F.lit(b"s"), c)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dt, T.DateType):
        return F.unix_date(c).cast("int")
    return c.cast("string")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None, approx: bool = False,
                   lg_k: int = 12) -> DataFrame:
    """Rows, distinct values, NULLs, lowest and highest value of every column, in one pass.

    With ``approx`` the distinct count comes from an HLL sketch (exact for
    small cardinalities, about 1.6% standard error at ``lg_k`` 12).
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        if approx:
            v = sketchable(df.schema[c].dataType, F.col(c))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)).alias(f"_d{i}"))
        else:
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.min(c).alias(f"_lo{i}"))
        aggs.append(F.max(c).alias(f"_hi{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        dt = df.schema[c].dataType
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                             F.col(f"_d{i}").cast("long").alias("distinct_count"),
                             F.col(f"_n{i}").cast("long").alias("null_count"),
                             value_text(dt, F.col(f"_lo{i}")).alias("low"),
                             value_text(dt, F.col(f"_hi{i}")).alias("high")))
    out = one.select(F.col("_rows").alias("rows"), F.inline(F.array(*rows)))
    name = "approx_distinct" if approx else "distinct_count"
    return out.select("column_name", F.col("position").cast("int").alias("position"), "rows",
                      F.col("distinct_count").alias(name), "null_count", "low", "high")


def ntile_of(row_no: Column, total: Column, n: int) -> Column:
    """Bucket 1..n of row ``row_no`` of ``total``; the first ``total mod n`` buckets get one row more."""
    q = floor_div(total, F.lit(n))
    rem = total - q * n
    big = rem * (q + 1)
    return F.when(row_no <= big, floor_div(row_no - 1, q + 1) + 1) \
        .otherwise(rem + floor_div(row_no - big - 1, F.greatest(q, F.lit(1))) + 1).cast("int")


def equal_height_histogram(df: DataFrame, value: str, tie: str, n: int = 10) -> DataFrame:
    """Equal-height buckets over ``value`` (ties broken by ``tie``): rows, cumulative rows, low, endpoint, step."""
    numbered = global_row_number(df.select(value, tie), [value, tie], total="_total")
    b = numbered.withColumn("bucket", ntile_of(F.col("row_no"), F.col("_total"), n))
    g = b.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.min(value).alias("low"),
                                F.max(value).alias("endpoint"))
    w = Window.orderBy("bucket")
    return g.select("bucket", "rows", F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, 0))
                    .alias("cumulative_rows"), "low", "endpoint",
                    (F.col("endpoint") - F.lag("endpoint").over(w)).cast(df.schema[value].dataType).alias("step"))


def equal_count_ranges(df: DataFrame, key: str, n: int = 16) -> DataFrame:
    """Split the distinct keys, in order, into n groups of equal size: lowest, highest and count per group."""
    ids = df.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = global_row_number(ids, [key], total="_total")
    b = numbered.withColumn("grp", ntile_of(F.col("row_no"), F.col("_total"), n))
    return b.groupBy("grp").agg(F.min(key).alias("low_id"), F.max(key).alias("high_id"),
                                F.count(F.lit(1)).alias("ids"))


def schema_diff(catalog: DataFrame, capture_a: str, capture_b: str) -> DataFrame:
    """Columns only in capture a or b, or differing in type, length, precision, scale or nullability."""
    key = ["dbid", "owner", "table_name", "column_name"]
    attrs = ["data_type", "data_length", "data_precision", "data_scale", "nullable"]
    a = catalog.where(F.col("captured_at") == ts_lit(capture_a)).select(
        *key, *[F.col(c).alias(f"a_{c}") for c in attrs], F.lit(True).alias("_in_a"))
    b = catalog.where(F.col("captured_at") == ts_lit(capture_b)).select(
        *key, *[F.col(c).alias(f"b_{c}") for c in attrs], F.lit(True).alias("_in_b"))
    j = a.join(b, key, "full")
    differing = [F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in attrs]
    diffs = F.concat_ws(",", *differing)
    change = (F.when(F.col("_in_b").isNull(), F.lit("only_a")).when(F.col("_in_a").isNull(), F.lit("only_b"))
              .when(diffs != "", F.lit("different")))
    out = j.select(*key, change.alias("change"),
                   F.when(F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull(), diffs).otherwise(F.lit(""))
                   .alias("diffs"))
    return out.where(F.col("change").isNotNull())


def catalog_as_of(catalog: DataFrame, as_of: str) -> DataFrame:
    """Each database's column catalog as of its latest capture at or before ``as_of``."""
    eligible = catalog.where(F.col("captured_at") <= ts_lit(as_of))
    latest = eligible.groupBy("dbid").agg(F.max("captured_at").alias("captured_at"))
    return eligible.join(latest, ["dbid", "captured_at"], "left_semi").select(
        "dbid", "owner", "table_name", "column_name", "captured_at", "column_id", "data_type", "data_length",
        "data_precision", "data_scale", "nullable")
