"""Token counts that follow edits without encoding whole texts again.

A document's text is cut into leaves of some hundred characters, at places that no pre-token can reach across.  A segment
tree over the leaves keeps the characters and tokens below every node.  An edit changes one or a few leaves: only these are
encoded again, with their neighbours where the text around the edit has joined them, and the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.bpe import SAFE_CUT, BytePairModel, Encoder, encoder_of

#: Characters in a leaf, about.
LEAF_CHARS = 512
TREE_TYPE = "struct<chars: array<long>, tokens: array<long>>"
EDITS_TYPE = "array<struct<start: long, length: long, text: string>>"


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """``text`` cut at safe places, at least ``size`` characters apart."""
    out, start = [], 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def sums(values: list[int]) -> list[int]:
    """A segment tree: node k has the children 2k and 2k + 1, the root is node 1 and the leaves are the second half."""
    width = 1 << max(0, len(values) - 1).bit_length()
    tree = [0] * width + values + [0] * (width - len(values))
    for k in range(width - 1, 0, -1):
        tree[k] = tree[2 * k] + tree[2 * k + 1]
    return tree


def update(tree: list[int], leaf: int, value: int) -> None:
    """Set one leaf and the sums above it."""
    k = len(tree) // 2 + leaf
    change, tree[k] = value - tree[k], value
    while k > 1:
        k //= 2
        tree[k] += change


def find_leaf(chars: list[int], at: int) -> tuple[int, int]:
    """The leaf that holds character ``at``, and where it starts (the last leaf with text, if ``at`` is the text's end)."""
    k, start, width = 1, 0, len(chars) // 2
    while k < width:
        k *= 2
        if at >= start + chars[k] and chars[k + 1]:
            start += chars[k]
            k += 1
    return k - width, start


def touched(text: str, chars: list[int], edits: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Runs of leaves to encode again: first leaf, last leaf and their text after the edits.

    Edits hold positions of the text before any of them, do not overlap and may come in any order.
    """
    width, runs = len(chars) // 2, []
    for start, length, new in sorted(edits):
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        first, at = find_leaf(chars, start)
        last, last_at = find_leaf(chars, end)
        if not runs or first > runs[-1][1]:
            runs.append([first, last, at, last_at + chars[width + last], []])
        elif last > runs[-1][1]:
            runs[-1][1], runs[-1][3] = last, last_at + chars[width + last]
        runs[-1][4].append((start, end, new))
    done: list[list] = []
    for first, last, at, stop, own in runs:
        done.append([first, last, at, stop, own])
        while True:
            run = done[-1]
            after = edited(text, run)
            # The cut before the run must still part a sign from white space; else its left neighbour joins the run.
            if run[2] > 0 and not (after and after[0].isspace() and not text[run[2] - 1].isspace()):
                leaf, begin = find_leaf(chars, run[2] - 1)
                if len(done) > 1 and done[-2][1] >= leaf:
                    before = done.pop(-2)
                    run[0], run[2], run[4] = before[0], before[2], before[4] + run[4]
                else:
                    run[0], run[2] = leaf, begin
            elif run[3] < len(text) and not (text[run[3]].isspace() and after and not after[-1].isspace()):
                leaf, begin = find_leaf(chars, run[3])
                run[1], run[3] = leaf, begin + chars[width + leaf]
                following = next((r for r in runs if r[0] <= leaf and r[0] > first), None)
                if following:  # the next run starts within this one: take over its edits
                    following[0], following[2], following[4] = run[0], run[2], run[4] + following[4]
                    following[1], following[3] = max(following[1], run[1]), max(following[3], run[3])
                    done.pop()
                    break
            else:
                break
    return [(r[0], r[1], edited(text, r)) for r in done]


def edited(text: str, run: list) -> str:
    _, _, at, stop, own = run
    parts = []
    for start, end, new in own:
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:stop]])


def apply_edits(encoder: Encoder, texts: list[str], trees: list[tuple[list[int], list[int]]],
                edits: list[list[tuple[int, int, str]]]) -> list[int]:
    """Update the trees in place; returns the characters encoded again per text.  All texts' pieces are encoded together."""
    pieces, places, encoded = [], [], []
    for row, (text, (chars, _), own) in enumerate(zip(texts, trees, edits)):
        encoded.append(0)
        for first, last, new in touched(text, chars, own) if own else ():
            slots = last - first + 1
            cut = leaves(new, max(1, len(new) // slots))
            cut = cut[: slots - 1] + ["".join(cut[slots - 1:])]
            for k in range(slots):
                pieces.append(cut[k] if k < len(cut) else "")
                places.append((row, first + k))
            encoded[-1] += len(new)
    for piece, (row, leaf), tokens in zip(pieces, places, encoder.counts(pieces).tolist()):
        update(trees[row][0], leaf, len(piece))
        update(trees[row][1], leaf, tokens)
    return encoded


class TokenCounter:
    """Count trees for a text column, and their update by edits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        shared = spark.sparkContext.broadcast(BytePairModel.from_file(path))

        @F.pandas_udf(TREE_TYPE)
        def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoder = encoder_of(shared)
            for texts in batches:
                cut = [leaves(t or "") for t in texts]
                tokens = iter(encoder.counts([leaf for own in cut for leaf in own]).tolist())
                yield pd.DataFrame({"chars": [sums([len(leaf) for leaf in own]) for own in cut],
                                    "tokens": [sums([next(tokens) for _ in own]) for own in cut]})

        @F.pandas_udf(f"struct<tree: {TREE_TYPE}, encoded_chars: long>")
        def change(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
            encoder = encoder_of(shared)
            for texts, state, edits in batches:
                trees = [(list(map(int, c)), list(map(int, t))) for c, t in zip(state["chars"], state["tokens"])]
                own = [[(e["start"] or 0, e["length"] or 0, e["text"] or "") for e in (x if x is not None else ())]
                       for x in edits]
                encoded = apply_edits(encoder, [t or "" for t in texts], trees, own)
                yield pd.DataFrame({"tree": [{"chars": c, "tokens": t} for c, t in trees], "encoded_chars": encoded})

        self._build, self._change = build.asNondeterministic(), change.asNondeterministic()

    def build(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with a column ``token_tree``; NULL counts as empty text (no tokens)."""
        return docs.withColumn("token_tree", self._build(text))

    def update(self, docs: DataFrame, edits: str = "edits", text: str = "text") -> DataFrame:
        """Apply each row's ``edits`` (start, characters removed, text put in; positions of the text as it stands in
        ``text``, without overlaps) to its tree.  Adds ``encoded_chars``; NULL or no edits leave a tree as it is."""
        changed = docs.withColumn("_changed", self._change(text, "token_tree", edits))
        return changed.withColumn("token_tree", F.col("_changed.tree")).withColumn(
            "encoded_chars", F.col("_changed.encoded_chars")).drop("_changed")


def tokens_in(tree: str = "token_tree"):
    """A tree's total number of tokens."""
    return F.element_at(F.col(tree)["tokens"], 2)
