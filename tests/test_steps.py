"""Operators that work in steps or along lines of text, against plain Python versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import hierarchy, memory_dumps
from fleetscope.sources import loaders


def test_fewest_steps_between_all_nodes(spark):
    rng = random.Random(3)
    steps = {(rng.randrange(40), rng.randrange(40)) for _ in range(55)} | {(100 + i, 101 + i) for i in range(37)} | {(7, 7), (137, 120)}
    above = {}
    for a, b in steps:
        above.setdefault(a, set()).add(b)
    expected = {}
    for node in above:
        seen, edge, level = set(), {node}, 0
        while edge:
            level += 1
            edge = {b for a in edge for b in above.get(a, ())} - seen
            expected.update({(node, b): level for b in edge})
            seen |= edge
    rows = spark.createDataFrame([*steps, *list(steps)[:5], (None, 1), (1, None)], "node long, up long")
    got = hierarchy.reachable(rows).collect()
    assert {(r.node, r.up): r.level for r in got} == expected and len(got) == len(expected)
    assert hierarchy.reachable(rows.limit(0)).count() == 0


@pytest.mark.parametrize("line,sep,fields", [
    ('1,"a ""b"", c",,x,', ",", ["1", 'a "b", c', "", "x", ""]), (",", ",", ["", ""]), ('"",""""', ",", ["", '"']),
    ('a"b,"c"d,"open', ",", ['a"b', '"c"d', '"open']), ('x|"y|z"|', "|", ["x", "y|z", ""]),
    ('  1 \t"a  ""b"""  x y"z ', None, ["1", 'a  "b"', "x", 'y"z']), ('"" "é\t" ü', None, ["", "é\t", "ü"]),
])
def test_fields_of_a_line(spark, line, sep, fields):
    assert spark.createDataFrame([(line,)], "value string").select(loaders.split_fields(F.col("value"), sep)).first()[0] == fields


def test_a_long_quoted_field(spark):
    text = 'say ""so"", ' * 100_000
    row = spark.createDataFrame([(f'1,"{text}",2',)], "value string").select(loaders.split_fields(F.col("value")).alias("f"))
    assert row.select(F.size("f"), F.length(F.get("f", F.lit(1)))).first()[:] == (3, len(text.replace('""', '"')))


def test_sections_of_a_dump(spark, monkeypatch):
    """Chunks count from a section's first line to its total line, or to the next section, wherever the lines are stored."""
    monkeypatch.setattr(memory_dumps, "LINE_BIN", 2)
    text = ['  Chunk 1 sz= 5 free " "', 'HEAP DUMP heap name="a"  desc=0x1', '  Chunk 2 sz=  7 perm "p^1 "', "", '  Chunk 3 sz= 8 free " "',
            "Total heap size    = 15", "FREE LISTS:", '  Chunk 3 sz= 8 free " "', 'HEAP DUMP heap name="b"  desc=0x2', '  Chunk 4 sz= 1 perm "q"',
            'HEAP DUMP heap name="a"  desc=0x3', '  Chunk 5 sz= 2 perm "q"']
    lines = spark.createDataFrame([(f, i + 1, t) for f in ("x", "y") for i, t in enumerate(text)], "file string, line_no long, text string")
    got = sorted(map(tuple, memory_dumps.chunks(lines.repartition(7)).where("file = 'x'").collect()))
    assert got == [("x", 2, "a", 7, "perm", "p^1 "), ("x", 2, "a", 8, "free", " "), ("x", 9, "b", 1, "perm", "q"), ("x", 11, "a", 2, "perm", "q")]
