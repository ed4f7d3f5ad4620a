"""Every registered job with reference SQL must agree with DuckDB on the small tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import fleetscope.plans
from tests.conftest import data_root
from tests.duck_compare import assert_same, duck


def _jobs():
    found = []
    for mod in pkgutil.iter_modules(fleetscope.plans.__path__):
        module = importlib.import_module(f"fleetscope.plans.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    found.append((f"{mod.name}.{fn.__name__}", fn, getattr(module, attr)))
    return sorted(found)


JOBS = _jobs()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_reference_sql(spark, scale, name, fn, sql):
    base = f"{data_root()}/{scale}"
    assert_same(fn(spark, base), duck(base), sql)


TIME_SENSITIVE = [j for j in JOBS if j[0].split(".")[1] in {
    "activity_top_report", "activity_timeline", "partition_skew", "redo_volume_by_period", "uptime_from_logs",
    "metrics_from_logs", "sample_snapshot_bracket", "exec_overlap", "statement_rates", "catalog_as_of",
    "monthly_account_mart_load", "signup_cohort", "samples_by_day_instance"}]


@pytest.mark.parametrize("name,fn,sql", TIME_SENSITIVE, ids=[j[0] for j in TIME_SENSITIVE])
def test_results_do_not_depend_on_the_session_time_zone(spark, name, fn, sql):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    base = f"{data_root()}/odd"
    assert_same(fn(other, base), duck(base), sql)
