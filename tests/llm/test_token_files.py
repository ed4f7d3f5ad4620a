"""Token files: random access against plain arrays, and round trips of odd documents."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from fleetscope.llm import token_files
from fleetscope.session import scratch_path


def test_any_place_is_found():
    rng = np.random.default_rng(4)
    for top in (1, 255, 256, 70_000, 2**32 - 1):
        parts = [rng.integers(0, top, n, endpoint=True).astype("<u4") for n in (0, 1, 63, 64, 65, 5000)]
        stored = token_files.TokenFile(token_files.TokenFile.content([3, 4, 5, 6, 7, 8], parts))
        every = np.concatenate(parts)
        places = rng.integers(0, len(every), 3000)
        assert (stored.at(places) == every[places]).all() and (stored.at(np.arange(len(every))) == every).all()
        assert stored.keys.tolist() == [3, 4, 5, 6, 7, 8] and np.diff(stored.starts).tolist() == [len(p) for p in parts]


def test_pieces_give_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = token_files.LibraryModel(f.read())
    signs = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\u200b", "a", "the", "é", "日本", "1", "'s", "<|endoftext|>", "!", "😀", "\u0301", "\u2003"]
    rng = random.Random(2)
    texts = ["", *("".join(rng.choices(signs, k=rng.randint(1, 14))) for _ in range(5000))]
    whole = model.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for text, found, expected in zip(texts, token_files.PieceEncoder(model).encode_batch(texts), whole):
        assert np.frombuffer(found, "<u4").tolist() == expected.ids, text


def test_the_tokenizer_gets_every_piece_once():
    class Counting:
        chars = 0

        def encode_batch_fast(self, texts, **options):
            self.chars += sum(map(len, texts))
            return tokenizer.encode_batch_fast(texts, **options)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = token_files.LibraryModel(f.read())
    tokenizer, model.tokenizer = model.tokenizer, Counting()
    rng = random.Random(3)
    words = [f"{end}word{k}" for k in range(50) for end in " \n\t"]
    texts = ["".join(rng.choices(words, k=100)) for _ in range(300)]
    encoder = token_files.PieceEncoder(model)
    got = [np.frombuffer(ids, "<u4").tolist() for part in (texts[:200], texts[200:]) for ids in encoder.encode_batch(part)]
    assert got == [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert model.tokenizer.chars == sum(map(len, words))


def test_documents_come_back_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 50)
    texts = {None: "no id", -2: None, 2**60 + 1: "a b c " * 40, 3: "", 4: "﻿ x\n\ny\r <|endoftext|>", 9: "x" * 3000}
    docs = spark.createDataFrame([*texts.items(), (4, texts[4])], "doc_id long, text string").selectExpr("*", "'old' AS ids", "1 AS key")
    path = scratch_path(spark, "tokens")
    token_files.write(docs, path, end_id=2)
    got = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist())
                 for r in token_files.with_start(token_files.read(spark, path)).collect())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    at = 0
    for (start, doc, ids), expected in zip(got, [None, -2, 3, 4, 4, 9, 2**60 + 1], strict=True):
        assert (start, doc, ids) == (at, expected, [*library.encode(texts[expected] or "", add_special_tokens=False).ids, 2])
        at += len(ids)


def test_no_documents(spark):
    path = scratch_path(spark, "tokens")
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), path, end_id=2)
    assert token_files.with_start(token_files.read(spark, path)).count() == 0
