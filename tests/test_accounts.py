"""Totals beneath the nodes of a hierarchy against a walk in plain Python."""

import random
from collections import Counter
from decimal import Decimal

from fleetscope.operators.hierarchy import totals_beneath


def walked(nodes):
    parents = {n: p for n, p, _ in nodes}
    members, amounts = Counter(), Counter()
    for node, _, amount in nodes:
        seen, at, level = {node}, parents[node], 1
        while at is not None and at not in seen:
            members[at, level] += 1
            amounts[at, level] += amount
            seen.add(at)
            at, level = parents.get(at), level + 1
    return {k: (n, amounts[k]) for k, n in members.items()}


def test_totals_beneath_trees_and_circles(spark):
    rng = random.Random(4)
    # A chain, a wide tree with absent parents, circles of one, two and seven with trees below them.
    links = [(i, i - 1 if i else None) for i in range(40)]
    links += [(i, rng.choice([None, 999, rng.randrange(100, i + 1)])) for i in range(100, 180)]
    links += [(200, 200), (201, 202), (202, 201)] + [(210 + i, 210 + (i + 1) % 7) for i in range(7)]
    links += [(i, rng.randrange(200, i)) for i in range(220, 260) if i - 1 >= 220] + [(220, 213), (203, None)]
    known = {n for n, _ in links}
    nodes = [(n, p if p in known or p in (None, 999) else 213, Decimal(n)) for n, p in links]
    table = spark.createDataFrame(nodes, "node long, parent long, amount decimal(28,2)")
    got = {(r["node"], r["level"]): (r["members"], r["amount"]) for r in totals_beneath(table).collect()}
    assert got == walked(nodes)
    assert totals_beneath(table.limit(0)).count() == 0
