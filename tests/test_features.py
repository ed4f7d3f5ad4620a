"""Everyday reports without reference SQL, checked against Python computations on the small tables."""

from __future__ import annotations

import datetime as dt

from fleetscope.plans import sql_features
from tests.conftest import data_root


def test_plan_ancestors_match_parent_walk(spark):
    base = f"{data_root()}/odd"
    lines = spark.read.parquet(f"{base}/plan_lines.parquet").select(
        "dbid", "sql_id", "plan_hash_value", "line_id", "parent_id").distinct().collect()
    parent = {(r.dbid, r.sql_id, r.plan_hash_value, r.line_id): r.parent_id for r in lines}
    expected = set()
    for (db, sql, ph, line), _ in parent.items():
        chain, cur, seen = [line], line, {line}
        while True:
            p = parent.get((db, sql, ph, cur))
            if p is None:
                break
            if p in seen or (db, sql, ph, p) not in parent:
                chain = None
                break
            chain.append(p)
            seen.add(p)
            cur = p
        if chain is None or parent.get((db, sql, ph, chain[-1])) is not None:
            continue
        for depth, anc in enumerate(reversed(chain), start=1):
            expected.add((db, sql, ph, line, depth, anc))
    got = {tuple(r) for r in sql_features.plan_ancestors_udtf(spark, base).collect()}
    assert got == expected


def test_statement_calendar_columns(spark):
    base = f"{data_root()}/sf0.001"
    rows = sql_features.statement_calendar(spark, base).collect()
    hist = {(r.dbid, r.inst_id, r.snap_id, r.sql_id, r.plan_hash_value): r
            for r in spark.read.parquet(f"{base}/statement_history.parquet").collect()}
    assert rows
    for r in rows:
        h = hist[(r.dbid, r.inst_id, r.snap_id, r.sql_id, r.plan_hash_value)]
        b = h.begin_time
        assert r.day == b.strftime("%Y-%m-%d") and r.hour == b.hour and r.weekday == b.strftime("%a")
        epoch = int((b - dt.datetime(1970, 1, 1)).total_seconds())
        assert r.epoch_s == epoch
        assert r.length_s == (h.end_time - h.begin_time).total_seconds()
        five = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(epoch / 300 + 0.5) * 300)
        assert r.nearest_5min == five


def test_nested_plans_flatten_back(spark):
    from fleetscope.operators.statements import flatten_plans, plans_nested

    base = f"{data_root()}/odd"
    lines = spark.read.parquet(f"{base}/plan_lines.parquet").dropDuplicates(
        ["dbid", "sql_id", "plan_hash_value", "line_id"])
    cols = ["dbid", "sql_id", "plan_hash_value", "line_id", "parent_id", "operation", "options", "object_name"]
    back = flatten_plans(plans_nested(lines)).select(*cols)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, lines.select(*cols).collect()), key=str)
