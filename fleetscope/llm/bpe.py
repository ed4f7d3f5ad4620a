"""Byte-level BPE encoding and decoding of document columns.

Texts are cut into pre-tokens; the distinct pre-tokens that a worker has not met yet are merged together in batched
numpy passes.  All their symbols lie in one flat array, every pass looks up the adjacent pairs by binary search in the
sorted pair keys and merges each word's lowest-ranked pair, until no word has a pair left to merge.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies cut text into pre-tokens: letters, contractions, digits, other signs, white space.
PRE_TOKEN = (r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Characters of text worked on at once within a worker, and pre-tokens remembered before the memory is started anew.
SLICE_CHARS, REMEMBERED = 500_000, 250_000
SAFE_CUT = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
NO_MERGE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairModel:
    """A vocabulary as arrays.  Its size is that of the vocabulary file, so it may be broadcast."""

    def __init__(self, spec: dict):
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        of_letter = {c: b for b, c in enumerate(byte_letters())}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max(chain(vocab.values(), added.values())) + 1
        pieces = [b""] * size
        for token, i in vocab.items():
            pieces[i] = bytes(of_letter[c] for c in token) if token not in added else b""
        for token, i in added.items():
            pieces[i] = token.encode()
        self.size, self.added = size, added
        number = np.uint32 if size * size < 2**32 else np.int64
        self.byte_ids = np.array([vocab[c] for c in byte_letters()], number)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], number)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], number)[order]
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_len = np.array([len(p) for p in pieces], np.int64)
        self.piece_at = np.cumsum(self.piece_len) - self.piece_len

    @classmethod
    def from_file(cls, path: str | None = None) -> BytePairModel:
        """``path``: a tokenizer JSON file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
            return cls(json.load(f))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty ``words``, one after the other, and the number of ids of each word."""
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        done_word, done_ids = [], []
        while len(ids):
            key = ids[:-1] * ids.dtype.type(self.size) + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.ranks[at], NO_MERGE)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(np.r_[rank, NO_MERGE], starts)
            sizes = np.diff(np.r_[starts, len(ids)])
            best = np.repeat(best, sizes)
            open_ = best != NO_MERGE
            done_word.append(word[~open_])
            done_ids.append(ids[~open_])
            take = np.flatnonzero((rank == best[:-1]) & (rank != NO_MERGE))
            # In a run such as "aaaa" the pairs overlap: every second one counts, from the left.
            first = np.r_[True, np.diff(take) != 1]
            run = np.maximum.accumulate(np.where(first, take, 0))
            take = take[(take - run) % 2 == 0]
            ids[take] = self.merged[at[take]]
            open_[take + 1] = False
            ids, word = ids[open_], word[open_]
        word, ids = np.concatenate(done_word or [word]), np.concatenate(done_ids or [ids])
        return ids[np.argsort(word, kind="stable")].astype("<u4"), np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for; ids outside the vocabulary stand for nothing."""
        ids = ids[ids < self.size]
        return self.piece_bytes[spans(self.piece_at[ids], self.piece_len[ids])].tobytes()


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """A worker's encoder: a model and the ids of the pre-tokens it has met."""

    def __init__(self, model: BytePairModel):
        self.model = model
        self.pattern = regex.compile(PRE_TOKEN)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(model.added, key=len, reverse=True))) + ")"
                                     ) if model.added else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.at, self.len = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for token, i in self.model.added.items():
            self.learn([token], np.array([i], "<u4"), np.array([1]))

    def learn(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.at = np.r_[self.at, len(self.ids) + np.cumsum(lengths) - lengths]
        self.ids, self.len = np.r_[self.ids, ids], np.r_[self.len, lengths]

    def pre_tokens(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.pattern.findall(text)
        parts = self.special.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.pattern.findall(part))]

    def places(self, words: list[str]) -> np.ndarray:
        """Where each word's ids are remembered; words not met before are merged first, all together."""
        if len(self.known) > REMEMBERED:
            self.forget()
        if new := [w for w in set(words) if w not in self.known]:
            self.learn(new, *self.model.merge([w.encode("utf-8", "replace") for w in new]))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def token_runs(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, list[tuple[int, bool]]]]:
        """For groups of texts, about ``SLICE_CHARS`` characters each: the ids of all their tokens and, for each text,
        where its ids end and whether the text goes on in the next group (very long texts come in slices)."""
        words, sizes, chars = [], [], 0
        for text in texts:
            for part, last in slices(text, SLICE_CHARS):
                found = self.pre_tokens(part)
                words += found
                sizes.append((len(found), not last))
                chars += len(part)
                if chars >= SLICE_CHARS:
                    yield self._run(words, sizes)
                    words, sizes, chars = [], [], 0
        if sizes:
            yield self._run(words, sizes)

    def _run(self, words: list[str], sizes: list[tuple[int, bool]]) -> tuple[np.ndarray, list[tuple[int, bool]]]:
        at = self.places(words)
        total = np.r_[0, np.cumsum(self.len[at])]
        ends = total[np.cumsum([n for n, _ in sizes])]
        return self.ids[spans(self.at[at], self.len[at])], [(int(e), more) for e, (_, more) in zip(ends, sizes)]

    def encode_batch(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out, parts = [], []
        for ids, ends in self.token_runs(texts):
            start = 0
            for end, unfinished in ends:
                parts.append(ids[start:end].tobytes())
                start = end
                if not unfinished:
                    out.append(b"".join(parts))
                    parts = []
        return out

    def encode(self, text: str) -> bytes:
        return self.encode_batch([text])[0]

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        return np.array([len(ids) // 4 for ids in self.encode_batch(texts)], np.int64)


def slices(text: str, size: int) -> Iterator[tuple[str, bool]]:
    """``text`` in slices of about ``size`` characters, each with whether it is the last.  Each cut lies before white space that follows a sign, where no
    pre-token can reach across; a text without such a place stays whole."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()], False
        start = cut.start()
    yield text[start:], True


_ENCODERS: dict[int, Encoder] = {}


def encoder_of(shared) -> Encoder:
    """The encoder of a broadcast model in this worker process; it outlives single batches."""
    key = id(shared.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(shared.value)
    return _ENCODERS[key]


class Tokenizer:
    """BPE columns for DataFrames; the vocabulary reaches the executors by broadcast (a few MB, fixed by its file)."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        shared = spark.sparkContext.broadcast(BytePairModel.from_file(path))

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = encoder_of(shared)
            for texts in batches:
                yield pd.Series(encoder.encode_batch(t or "" for t in texts))

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = shared.value
            for packed in batches:
                yield pd.Series([model.decode(np.frombuffer(p or b"", "<u4")).decode("utf-8", "replace") for p in packed])

        # Marked so that a plan never encodes a text twice when several columns use its ids.
        self._encode, self._decode = encode.asNondeterministic(), decode

    def encode(self, text: Column | str) -> Column:
        """Token ids, packed as little-endian unsigned 32-bit integers (4 bytes a token).  NULL counts as empty text."""
        return self._encode(text)

    def decode(self, packed: Column | str) -> Column:
        """The text of packed ids.  Bytes that form no character become U+FFFD; NULL gives an empty text."""
        return self._decode(packed)


def token_digests(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: number of tokens, SHA-256 of the packed ids and of the text decoded from them."""
    packed = docs.select(key, tokenizer.encode(text).alias("_ids"))
    return packed.select(
        key, (F.octet_length("_ids") / 4).cast("long").alias("n_tokens"), F.sha2("_ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("_ids").cast("binary"), 256).alias("decoded_sha256"))
