"""Hash trees against a plain recursive version, with repeated and incomplete rows."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import merkle

hashed = lambda text: sha256(text.encode()).hexdigest()


def climbed(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [hashed("".join(nodes[i: i + 8])) for i in range(0, len(nodes), 8)]
        levels.append(nodes)
    return levels


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_a_place_of_its_own(levels):
    places = [p for depth in range(levels) for p in merkle.address(levels, depth, np.arange(8**depth)).tolist()]
    assert sorted(places) == list(range(merkle.tree_size(levels)))


def test_subtrees_lie_together():
    above = merkle.address(4, 2, np.array([1]))[0]
    assert merkle.address(4, 3, np.arange(8, 16)).tolist() == list(range(above + 1, above + 9))


def test_proofs(spark):
    """A part that fills two blocks, one that just fills an inner node, a single row, and rows without a part."""
    rows = [(i, "big") for i in range(4100)] + [(i, "eight") for i in range(8)] + [(5, "one"), (None, None), (7, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string").repartition(5).select(
        "*", merkle.row_hash(["doc_id", "lang"]).alias("leaf"), F.lit("old").alias("root"))
    got = merkle.prove(docs).withColumn("top", merkle.folded("leaf", "proof")).collect()
    own = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    parts = {}
    for doc, lang in sorted(rows, key=lambda r: (r[1] or "", r[0] is not None, r[0] or 0)):
        parts.setdefault(lang, []).append(hashed(own(doc) + own(lang)))
    roots = {lang: climbed(leaves)[-1][0] for lang, leaves in parts.items()}
    root = climbed(list(roots.values()))[-1][0]
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.top) == (roots[r.lang], root, root)
        assert len(r.proof) == len(climbed(parts[r.lang])) - 1 + 1
    wrong = merkle.prove(docs).select(merkle.folded(F.sha2("leaf", 256), "proof").alias("top"), "root").where("top = root")
    assert wrong.isEmpty()
    assert merkle.prove(docs.limit(0)).count() == 0
