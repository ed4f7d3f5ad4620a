"""Hand-computed cases and brute-force comparisons on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from fleetscope.operators import counters as C
from fleetscope.operators import graph as G
from fleetscope.operators import latency as L
from fleetscope.operators import logs as X
from fleetscope.operators import ranges as R

T0 = dt.datetime(2025, 6, 2)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_latency_histogram_examples(spark):
    s = spark.createDataFrame([(1, "e", "WAITING", t) for t in (500, 3000, 2_000_000)] + [(1, "e", "WAITING", 0)],
                              "dbid long, event string, session_state string, time_waited_us long")
    got = {r.bucket_ms: r.est_waits for r in L.latency_histogram(s).collect()}
    assert got[1] == pytest.approx(2000.0) and got[4] == pytest.approx(333.333333) and got[2048] == 1.0
    assert set(got) == {1, 4, 2048}


def test_collapse_runs_example(spark):
    # Trace lines made up for the test.
    lines = []
    n = 0
    for stack in ["a", "a", "b", "a"]:
        for text in ["----- stack sample -----", f"{stack}+0x1f", "main+0x10 "]:
            n += 1
            lines.append(("/t/x.trc", n, text))
    df = spark.createDataFrame(lines, "file string, line_no long, text string")
    got = [(r.run_no, r.stack, r.samples) for r in X.collapse_runs(df).orderBy("run_no").collect()]
    assert got == [(1, "a;main", 2), (2, "b;main", 1), (3, "a;main", 1)]


def test_asof_bracket_example(spark):
    marks = spark.createDataFrame([(1, 10, ts(10)), (1, 20, ts(20)), (1, 30, ts(30))],
                                  "k long, snap_id long, snap_time timestamp_ntz")
    pts = spark.createDataFrame([(1, "a", ts(5)), (1, "b", ts(20)), (1, "c", ts(35)), (2, "d", ts(20))],
                                "k long, name string, t timestamp_ntz")
    got = {r.name: (r.prev_id, r.next_id, r.has_marks)
           for r in R.asof_bracket(pts, marks, ["k"], "t", "snap_time", "snap_id", bin_width=7_000_000).collect()}
    assert got == {"a": (None, 10, True), "b": (10, 30, True), "c": (30, None, True), "d": (None, None, False)}


def test_histogram_rates_example(spark):
    h = spark.createDataFrame([(1, 1, "e", 8, 1, ts(0), 100), (1, 1, "e", 8, 2, ts(3), 130)],
                              "dbid long, inst_id int, event_name string, bound_ms long, snap_id long, "
                              "snap_time timestamp_ntz, wait_count long")
    r = L.histogram_rates(h).where("snap_id = 2").collect()[0]
    assert r.waits_per_s == 10.0 and r.ms_per_s == 60.0


def test_counter_deltas_sum_and_reset(spark):
    rows = [(1, 1, "INSTANCE", None, None, "STAT", "x", i, ts(i * 3600), v)
            for i, v in enumerate([10, 15, 15, 40, 3, 8])]
    rows.append(rows[2])  # a repeated delivery
    df = spark.createDataFrame(rows, "dbid long, inst_id int, scope string, sid int, serial int, stat_class string, "
                                     "stat_name string, snap_id long, snap_time timestamp_ntz, value long")
    d = C.counter_deltas(df.dropDuplicates()).orderBy("snap_id").collect()
    assert [r.delta for r in d] == [None, 5, 0, 25, 3, 5]
    assert sum(r.delta for r in d[1:4]) == 40 - 10


def _walk_py(rows, start):
    by_key = {(r[2], r[3]): r for r in rows}
    path, seen, cur = [start[4]], {(start[2], start[3])}, start
    while True:
        nxt = (cur[5], cur[6])
        if cur[6] is None:
            return path, False
        if nxt not in by_key:
            return path, False
        if nxt in seen:
            return path, True
        cur = by_key[nxt]
        seen.add(nxt)
        path.append(cur[4])


def test_wait_chains_match_python_walk(spark):
    # One tick: 1->2->3 (3 unblocked), 4->5->6->5 (cycle), 7->(1,99) unsampled, 8 blocks itself.
    rows = [(1, 1, 1, 1, "a", 1, 2), (1, 1, 1, 2, "b", 1, 3), (1, 1, 1, 3, "c", None, None),
            (1, 1, 1, 4, "d", 1, 5), (1, 1, 1, 5, "e", 1, 6), (1, 1, 1, 6, "f", 1, 5),
            (1, 1, 1, 7, "g", 1, 99), (1, 1, 1, 8, "h", 1, 8), (1, 1, 2, 1, "x", 1, 2)]
    df = spark.createDataFrame(rows, "dbid long, sample_id long, inst_id int, session_id int, label string, "
                                     "blocking_inst_id int, blocking_session int")
    got = {(r.inst_id, r.session_id, r.sample_id): (list(r.path), r.end_kind == "cycle")
           for r in G.follow_blockers(df, df, carry=["inst_id", "session_id"]).collect()}
    for r in rows:
        same_tick = [x for x in rows if x[1] == r[1]]
        assert got[(r[2], r[3], r[1])] == _walk_py(same_tick, r)


def test_point_in_range_join_matches_brute_force(spark):
    rnd = random.Random(7)
    ranges, lo = [], 0
    for _ in range(60):
        lo += rnd.randint(0, 40)
        size = rnd.randint(1, 300)
        ranges.append((1, lo, lo + size - 1, len(ranges)))
        lo += size
    points = [(1, rnd.randint(0, lo + 50)) for _ in range(400)] + [(2, 5)]
    r = spark.createDataFrame(ranges, "k long, lo long, hi long, rid int")
    p = spark.createDataFrame(points, "k long, x long").distinct()
    got = sorted((row.x, row.rid) for row in R.point_in_range_join(p, r, ["k"], "x", "lo", "hi", 64).collect())
    expected = sorted({(x, rid) for k, x in set(points) for kk, a, b, rid in ranges if k == kk and a <= x <= b})
    assert got == expected


def test_global_row_number_and_count_preceding(spark):
    rnd = random.Random(3)
    vals = [(i, rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(vals, "id long, v long")
    numbered = {r.id: r.row_no for r in R.global_row_number(df, ["v", "id"], partitions=7).collect()}
    assert [numbered[i] for _, i in sorted((v, i) for i, v in vals)] == list(range(1, 501))
    events = spark.createDataFrame([(1, ts(rnd.randint(0, 20000))) for _ in range(300)], "g long, t timestamp_ntz")
    queries = spark.createDataFrame([(1, ts(rnd.randint(0, 20000)), i) for i in range(100)],
                                    "g long, t timestamp_ntz, qid int")
    ev = [r.t for r in events.collect()]
    for strict in (True, False):
        got = {r.qid: r.n for r in R.count_preceding(events, queries, ["g"], "t", strict, bin_width=900_000_000)
               .collect()}
        for q in queries.collect():
            assert got[q.qid] == sum(1 for t in ev if (t < q.t if strict else t <= q.t))


def test_exec_overlap_matches_pairs(spark, tmp_path):
    from fleetscope.plans import chains

    rnd = random.Random(11)
    rows = []
    for e in range(40):
        start = rnd.randint(0, 300)
        length = rnd.choice([0, 0, 10, 20, 50, 120])
        for k in range(0, length + 1, 10):
            rows.append((1, "s1", 1, e, 7, e, ts(start), ts(start + k)))
    cols = "dbid long, sql_id string, inst_id int, session_id int, session_serial int, sql_exec_id long, " \
           "sql_exec_start timestamp_ntz, sample_time timestamp_ntz"
    df = spark.createDataFrame(rows, cols).withColumn("sample_id", F.monotonically_increasing_id())
    path = str(tmp_path / "activity_samples.parquet")
    df.write.parquet(path)
    got = {r.sql_exec_id: r.overlapping for r in chains.exec_overlap(spark, str(tmp_path)).collect()}
    ex = {}
    for r in rows:
        s, e_ = ex.get(r[5], (r[6], r[7]))
        ex[r[5]] = (s, max(e_, r[7]))
    for a, (sa, ea) in ex.items():
        assert got[a] == sum(1 for b, (sb, eb) in ex.items() if b != a and sa < eb and ea > sb)


def _family_py(program, session_type):
    import re

    if program is None:
        return None
    if session_type == "BACKGROUND" or re.search(r"\((P|J)[0-9]+\)", program):
        fam = program[program.index("("):] if "(" in program else program
    else:
        m = re.match(r"(?s)^(.*)@.*\(", program)
        fam = "(" + (m.group(1) if m else program) + ")"
    return re.sub("[0-9]", "n", fam)


def test_program_family_matches_python_rule(spark):
    from fleetscope.operators.activity import program_family

    # Program names made up for the test, including odd ones.
    rows = [("dbproc@app07.corp.example (P000)", "FOREGROUND"), ("jdbc-thin-client", "FOREGROUND"),
            ("sqlcli@app09.corp.example (TCP)", "FOREGROUND"), ("etl-runner@app01.corp.example", "FOREGROUND"),
            ("engine (LGWR)", "BACKGROUND"), ("engine", "BACKGROUND"), ("a@b@c (x)", "FOREGROUND"),
            ("pyconn/3.2 (app10.corp.example)", "FOREGROUND"), (None, "FOREGROUND"), ("", "FOREGROUND"),
            ("w@h (J12) extra", "FOREGROUND"), ("Ünicode@hôst (TCP)", "FOREGROUND")]
    df = spark.createDataFrame(rows, "program string, session_type string")
    got = [r.f for r in df.select(program_family().alias("f")).collect()]
    assert got == [_family_py(p, t) for p, t in rows]


def test_text_tokens_and_search_match_python(spark):
    from fleetscope.operators.statements import text_search, text_tokens

    # Statement texts made up for the test: double and trailing spaces, line breaks, empty text.
    texts = [(1, "a", "select  x from t "), (1, "b", "  lead"), (1, "c", ""), (1, "d", "one\nTwo BALANCES\r\nthree"),
             (1, "e", "x  ")]
    df = spark.createDataFrame(texts, "dbid long, sql_id string, sql_text string")
    got = sorted((r.sql_id, r.pos, r.token) for r in text_tokens(df).collect())
    expected = set()
    for _, sid, text in texts:
        body = text[:-1] if text.endswith(" ") else text
        for i, tok in enumerate(body.split(" "), start=1):
            expected.add((sid, i, tok))
    assert got == sorted(expected)
    hits = sorted((r.sql_id, r.line_no, r.line) for r in text_search(df, "balances").collect())
    assert hits == [("d", 2, "Two BALANCES\r")]


def test_rounding_and_power_of_two_helpers(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from fleetscope.functions.expr import pow2_ceil, pow2_floor, ratio_half_up

    rnd = random.Random(5)
    vals = [1, 2, 3, 4, 5, 1023, 1024, 1025, 2 ** 29 - 1, 2 ** 29, 2 ** 29 + 1, 2 ** 40] + \
        [rnd.randint(1, 10 ** 12) for _ in range(200)]
    pairs = [(n, d) for n in vals[:60] for d in (1, 3, 7, 1000, 1209600)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", ratio_half_up("n", "d", 1).alias("r1"), ratio_half_up("n", "d", 0).alias("r0"),
                     pow2_ceil("n").alias("up"), pow2_floor("n").alias("down")).collect()
    for r in rows:
        exact = Decimal(r.n) / Decimal(r.d)
        assert r.r1 == float(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        assert r.r0 == int(exact.quantize(Decimal("1"), rounding=ROUND_HALF_UP))
        assert r.up == 1 << (r.n - 1).bit_length() and r.down == 1 << (r.n.bit_length() - 1)


def test_equal_count_ranges_small_and_uneven(spark):
    from fleetscope.operators.audits import equal_count_ranges

    for total, n in [(3, 5), (10, 4), (16, 16), (17, 16), (1, 3)]:
        df = spark.createDataFrame([(i * 10,) for i in range(total)] + [(None,)], "id long")
        got = sorted((r.grp, r.low_id, r.high_id, r.ids) for r in equal_count_ranges(df, "id", n).collect())
        q, rem = divmod(total, n)
        expected, start = [], 0
        for g in range(1, n + 1):
            size = q + 1 if g <= rem else q
            if size:
                ids = list(range(start, start + size))
                expected.append((g, ids[0] * 10, ids[-1] * 10, size))
            start += size
        assert got == expected, (total, n)
