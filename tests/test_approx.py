"""Sketch-based distinct counts stay within 5% of the exact count, and are exact up to 100."""

from __future__ import annotations

import pytest

from fleetscope.plans.activity_reports import distinct_statements_approx
from fleetscope.plans.capacity_audits import column_profile_approx
from tests.conftest import data_root
from tests.duck_compare import duck


def _close(approx: int, exact: int) -> bool:
    return approx == exact if exact <= 100 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_approx(spark, scale):
    base = f"{data_root()}/{scale}"
    got = {r.column_name: r for r in column_profile_approx(spark, base).collect()}
    con = duck(base)
    cols = [c[0] for c in con.execute("DESCRIBE activity_samples").fetchall()]
    assert list(got) == cols or sorted(got) == sorted(cols)
    for i, c in enumerate(cols):
        exact, nulls, rows = con.execute(
            f"SELECT count(DISTINCT {c}), count(*) FILTER (WHERE {c} IS NULL), count(*) FROM activity_samples").fetchone()
        r = got[c]
        assert r.position == i + 1 and r.rows == rows and r.null_count == nulls
        assert _close(r.approx_distinct, exact), (c, r.approx_distinct, exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_statements_approx(spark, scale):
    base = f"{data_root()}/{scale}"
    got = {(r.dbid, r.day): r for r in distinct_statements_approx(spark, base).collect()}
    exact = duck(base).execute("""
        SELECT dbid, CAST(sample_time AS DATE), count(*), count(DISTINCT sql_id),
               count(DISTINCT (inst_id, session_id, session_serial)), count(DISTINCT current_obj)
        FROM activity_samples GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for dbid, day, rows, sqls, sessions, objects in exact:
        r = got[(dbid, day)]
        assert r.rows == rows
        assert _close(r.sql_ids, sqls) and _close(r.sessions, sessions) and _close(r.objects, objects)
