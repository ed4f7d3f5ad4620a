"""Invariants: one chain per start, shares cover all samples, repeatable rebuilds."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.operators import activity as A
from fleetscope.operators import graph as G
from fleetscope.plans import ledger_jobs
from fleetscope.sources.tables import read_distinct
from tests.conftest import data_root


def test_one_wait_chain_per_starting_sample(spark):
    s = read_distinct(spark, f"{data_root()}/odd", "activity_samples",
                      ["event", "blocking_inst_id", "blocking_session"])
    nodes = G.sample_nodes(s, F.coalesce("event", F.lit("ON CPU")))
    paths = G.follow_blockers(nodes, nodes)
    assert paths.count() == s.count()
    assert paths.select("dbid", "sample_id", "inst_id", "session_id").distinct().count() == s.count()


def test_wait_class_shares_cover_every_sample(spark):
    s = read_distinct(spark, f"{data_root()}/odd", "activity_samples", ["sql_id", "wait_class"])
    r = A.activity_by_wait_class(s).agg(F.sum("seconds").alias("seconds"),
                                        F.sum(F.col("cpu") + sum(F.col(c) for c, _ in A.WAIT_CLASS_COLUMNS))
                                        .alias("classified")).first()
    assert r.seconds == 10 * s.count()
    assert r.classified <= s.count()


def test_mart_rebuild_is_repeatable(spark, tmp_path):
    base = f"{data_root()}/odd"
    path = str(tmp_path / "mart")
    first = sorted(map(tuple, ledger_jobs.load_monthly_mart(spark, base, path, "2024-07", "2025-06", "K7").collect()),
                   key=str)
    ledger_jobs.load_monthly_mart(spark, base, path, "2024-07", "2025-06", "M3")
    again = sorted(map(tuple, ledger_jobs.load_monthly_mart(spark, base, path, "2024-07", "2025-06", "K7").collect()),
                   key=str)
    assert first == again
    products = {r.product_id for r in spark.read.parquet(path).select("product_id").distinct().collect()}
    assert products == {"K7", "M3"}


def test_mart_rejects_bad_parameters(spark):
    import pytest

    for args in [("2024-13", None, "K7"), ("2024-07", "2024-06", "K7"), ("2024-07", None, " K7")]:
        with pytest.raises(ValueError):
            ledger_jobs.load_monthly_mart(spark, f"{data_root()}/odd", "/nonexistent", *args)
