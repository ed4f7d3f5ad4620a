"""Writers and table maintenance: reruns, restarts, rejects and encryption on rows built here."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators import maintenance as M
from fleetscope.plans import ledger_jobs
from fleetscope.sources import loaders
from tests.conftest import data_root

T0 = dt.datetime(2025, 6, 2)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_purge_keeps_rows_at_cutoff(spark, tmp_path):
    rows = [(i, T0 + dt.timedelta(hours=12 * i)) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz").withColumn("day", F.to_date("ts"))
    path = str(tmp_path / "p")
    df.write.partitionBy("day").parquet(path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
                           T.StructField("day", T.DateType())])
    M.purge_history(spark, path, schema, "day", "ts", "2025-06-04 12:00:00")
    assert sorted(r.id for r in spark.read.schema(schema).parquet(path).collect()) == [5, 6, 7, 8, 9]


def test_change_where_moves_rows_and_empties_old_partitions(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("code", T.StringType()),
                           T.StructField("created", T.TimestampNTZType()), T.StructField("month", T.StringType())])
    rows = [(1, "X", dt.datetime(2025, 1, 31, 10)), (2, "K", dt.datetime(2025, 1, 5)), (3, "X", dt.datetime(2025, 3, 2)),
            (4, None, dt.datetime(2025, 3, 3))]
    df = spark.createDataFrame(rows, "id long, code string, created timestamp_ntz")
    month = F.date_format("created", "yyyy-MM")
    path = str(tmp_path / "c")
    df.withColumn("month", month).write.partitionBy("month").parquet(path)
    M.change_where(spark, path, schema, F.col("code") == "X", {"created": F.expr("created + make_ym_interval(0, 1)")},
                   "month", month)
    got = sorted((r.id, r.created, r.month) for r in spark.read.schema(schema).parquet(path).collect())
    assert got == [(1, dt.datetime(2025, 2, 28, 10), "2025-02"), (2, dt.datetime(2025, 1, 5), "2025-01"),
                   (3, dt.datetime(2025, 4, 2), "2025-04"), (4, dt.datetime(2025, 3, 3), "2025-03")]


def test_merge_rejects_duplicate_source_keys(spark):
    t = spark.createDataFrame([(1, "a")], "k long, v string")
    s = spark.createDataFrame([(2, "b"), (2, "c")], "k long, v string")
    with pytest.raises(M.DuplicateSourceKeys):
        M.merge_upsert(t, s, ["k"], ["v"])


def test_delimited_loader_rejects_and_limit(spark, tmp_path):
    # Lines made up for the test: two good, one with a bad amount, one short.
    lines = ["1|7|D-CARD|10.50||K7|2025-01-01 10:00:00", "2|7|D-CARD|3.00|note|K7|2025-01-02 10:00:00",
             "3|7|D-CARD|n/a||K7|2025-01-03 10:00:00", "4|7|D-CARD"]
    folder = tmp_path / "files"
    folder.mkdir()
    with gzip.open(folder / "a.gz", "wt") as f:
        f.write("\n".join(lines) + "\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("cust", T.LongType()),
                           T.StructField("code", T.StringType()), T.StructField("amount", T.DecimalType(18, 2)),
                           T.StructField("remarks", T.StringType()), T.StructField("product", T.StringType()),
                           T.StructField("created", T.TimestampNTZType())])
    rejects = str(tmp_path / "rejects")
    good = loaders.load_delimited_with_rejects(spark, str(folder / "*.gz"), schema, reject_limit=0.5,
                                               rejects_path=rejects)
    assert sorted(r.id for r in good.collect()) == [1, 2]
    assert [r.remarks for r in good.orderBy("id").collect()] == [None, "note"]
    bad = loaders.load_rejects(spark, rejects).collect()
    assert sorted(r.raw_line for r in bad) == sorted(lines[2:]) and all(r.file_name.endswith("a.gz") for r in bad)
    with pytest.raises(loaders.RejectLimitExceeded):
        loaders.load_delimited_with_rejects(spark, str(folder / "*.gz"), schema, reject_limit=0.2)


def test_protected_columns_hold_no_plaintext(spark, tmp_path):
    acc = spark.read.parquet(f"{data_root()}/odd/accounts.parquet")
    path = str(tmp_path / "enc")
    key = os.urandom(32).hex()
    back = ledger_jobs.protect_accounts(spark, acc, path, key)
    assert _rows(back.select(*acc.columns)) == _rows(acc)
    stored = spark.read.parquet(path)
    assert isinstance(stored.schema["login_name"].dataType, T.BinaryType)
    leaked = stored.join(acc.select("customer_id", F.col("login_name").alias("_plain")), "customer_id") \
        .where(F.col("login_name").cast("string") == F.col("_plain")).count()
    assert leaked == 0


def test_change_where_keeps_the_null_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", "x")], "id long, v string, part string")
    rows.write.partitionBy("part").parquet(path)
    M.change_where(spark, path, rows.schema, F.col("id") == 1, {"v": F.lit("new")}, "part", F.lit(None).cast("string"))
    assert set(map(tuple, spark.read.schema(rows.schema).parquet(path).collect())) == {(1, "new", None), (2, "b", None), (3, "c", "x")}


def test_mart_month_without_rows_is_emptied(spark, tmp_path):
    base, mart = tmp_path / "base", str(tmp_path / "mart")
    source = f"{data_root()}/sf0.001"
    for name in ("account_requests", "accounts", "credit_log"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(str(base / f"{name}.parquet"))
    before = ledger_jobs.load_monthly_mart(spark, str(base), mart, "2024-07", "2024-09", "K7").collect()
    for name in ("account_requests", "credit_log"):
        kept = spark.read.parquet(f"{source}/{name}.parquet").where("created_date < '2024-08-01' OR created_date >= '2024-09-01'")
        kept.write.mode("overwrite").parquet(str(base / f"{name}.parquet"))
    after = ledger_jobs.load_monthly_mart(spark, str(base), mart, "2024-07", "2024-09", "K7").collect()
    assert {r["stat_month"] for r in before} == {"2024-07", "2024-08", "2024-09"}
    assert {r["stat_month"] for r in after} == {"2024-07", "2024-09"}


def test_flags_of_wide_masks(spark):
    from fleetscope.operators.decode import flag_counts

    masks = ["ffffffffffffffff", "8000000000000001", "0", None]
    got = {r["bit"]: r["times_set"] for r in flag_counts(spark.createDataFrame([(m,) for m in masks], "mask string"), "mask").collect()}
    assert got == {b: 2 if b in (0, 63) else 1 for b in range(64)}


def test_distinct_counts_are_exact_for_a_hundred_values(spark):
    from fleetscope.operators.activity import distinct_per_day_approx

    rows = spark.range(20_000).selectExpr(
        "id DIV 100 AS dbid", "TIMESTAMP_NTZ '2025-06-02 00:00:00' AS sample_time", "CAST(id AS string) AS sql_id", "1 AS inst_id",
        "id AS session_id", "1 AS session_serial", "id AS current_obj")
    assert distinct_per_day_approx(rows).where("sql_ids <> 100 OR sessions <> 100 OR objects <> 100").count() == 0
