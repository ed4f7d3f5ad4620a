"""Encoding against the tokenizers library, and counts after edits against counting anew."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Reference

from fleetscope.llm import bpe, token_counts

SIGNS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\u200b", "a", "the", "é", "日本", "1", "²", "'s", "'", "<|endoftext|>", "!", "😀",
         "\u0301", "\x00", "aaaa", "_", "\ufeff"]


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.BytePairModel.from_file())


@pytest.fixture(scope="module")
def reference():
    return Reference.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encodes_and_decodes_like_the_reference(encoder, reference):
    rng = random.Random(3)
    texts = ["", *("".join(rng.choices(SIGNS, k=rng.randint(0, 14))) for _ in range(3000))]
    for text, packed in zip(texts, encoder.encode_batch(texts)):
        ids = np.frombuffer(packed, "<u4")
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids, text
        assert encoder.model.decode(ids).decode("utf-8", "replace") == text


def test_slices_give_the_same_ids(encoder, monkeypatch):
    texts = ["one two  three\n\nfour " * 300, "x" * 5000, "", "five"]
    whole = encoder.encode_batch(texts)
    monkeypatch.setattr(bpe, "SLICE_CHARS", 50)
    assert encoder.encode_batch(texts) == whole


def test_digests_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a b", "x"), (3, "a b", "x")], "doc_id long, text string, n_tokens string")
    got = sorted(tuple(r) for r in bpe.token_digests(rows, bpe.Tokenizer(spark)).collect())
    assert [r[:2] for r in got] == [(1, 0), (2, 0), (3, 2), (3, 2)]
    assert got[0][2:] == got[1][2:]
    assert bpe.token_digests(rows.limit(0), bpe.Tokenizer(spark)).count() == 0


def test_counts_follow_edits(encoder):
    rng = random.Random(5)
    some = lambda n: "".join(rng.choices(["a", "the", " ", "  ", "\n", "é", "1", "'s", "!", "ing", "<|endoftext|>"], k=rng.randint(0, n)))
    for _ in range(1500):
        text = some(60)
        leaves = token_counts.leaves(text, 5)
        tree = token_counts.sums([len(x) for x in leaves]), token_counts.sums(encoder.counts(leaves).tolist())
        places = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(1, 4))))
        edits = [(a, rng.choice([0, b - a]), some(4)) for a, b in zip(places[::2], places[1::2])]
        new = text
        for start, length, piece in reversed(edits):
            new = new[:start] + piece + new[start + length:]
        token_counts.apply_edits(encoder, [text], [tree], [rng.sample(edits, len(edits))])
        assert (tree[0][1], tree[1][1]) == (len(new), encoder.counts([new])[0])


def test_edits_of_odd_rows(spark):
    rows = spark.sql(f"""SELECT * FROM VALUES (1, NULL, array(named_struct('start', 0L, 'length', 5L, 'text', 'new words'))), (2, 'a b', NULL),
        (3, '', array()) AS t (doc_id, text, edits)""").selectExpr("doc_id", "text", f"CAST(edits AS {token_counts.EDITS_TYPE}) AS edits")
    counter = token_counts.TokenCounter(spark)
    got = counter.update(counter.build(rows)).select("doc_id", token_counts.tokens_in()).collect()
    assert sorted(map(tuple, got)) == [(1, 2), (2, 2), (3, 0)]
