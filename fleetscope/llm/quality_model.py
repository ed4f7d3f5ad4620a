"""A quality score for texts from a small convolutional network over bytes.

Every byte is read together with a flag that says whether it goes on repeating what stood just before.  Learned filters
slide over these signs; each overlapping chunk of the text keeps every filter's strongest response, and the mean over all
chunks gives one probability.  Chunks cover the whole text, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.words import groups

#: Distances between the bytes that a filter sees, the bytes in half a chunk (chunks overlap by that), number of filters.
TAPS, HALF, FILTERS = (0, 1, 2, 4, 8, 16), 256, 8
REACH = TAPS[-1]
#: Distances at which a repetition of the last four bytes is noticed.
LAGS = range(2, 25)
#: Zero bytes between texts that are scored together, so that none sees another.
GAP = 32
#: Labelled texts of each class that training reads at most, and chunks of each text.
SAMPLE, SAMPLE_CHUNKS = 2000, 8


def signs(raw: np.ndarray) -> np.ndarray:
    """Bytes, plus 256 where the four bytes from there on stood a few places before."""
    out = raw.astype(np.uint16)
    if len(raw) > 4 + LAGS[0]:
        four = np.ndarray((len(raw) - 3,), "<u4", raw.tobytes(), strides=(1,)).copy()
        again = np.zeros(len(four), bool)
        for lag in LAGS:
            again[lag:] |= four[lag:] == four[:-lag] if lag < len(four) else False
        again &= raw[: len(four)] != 0  # the zeros between texts repeat nothing
        out[: len(four)] += again.astype(np.uint16) * np.uint16(256)
    return out


@dataclass
class ByteNetwork:
    """``tables``: a filter's weight for every sign at every tap; ``weights`` and ``bias`` combine the pooled responses."""

    tables: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality per text; an empty text has no responses and gets what the bias alone gives."""
        gap = b"\0" * GAP
        every = signs(np.frombuffer(gap.join([*texts, b""]), np.uint8))
        found = sum(self.tables[k].take(every[tap: len(every) - REACH + tap], axis=0) for k, tap in enumerate(TAPS)) if len(
            every) > REACH else np.zeros((0, FILTERS), np.float32)
        pooled = np.zeros((len(texts), FILTERS))
        starts, owner, at = [], [], 0
        for t, text in enumerate(texts):
            halves = range(at, at + len(text), HALF)
            starts += [*halves, at + len(text)]  # the last stretch is the gap
            owner += [t] * len(halves) + [-1]
            at += len(text) + GAP
        if not len(found):
            return self.combined(pooled)
        starts, owner = np.array(starts), np.array(owner)
        inside = starts < len(found)
        starts, owner = starts[inside], owner[inside]
        best = np.maximum.reduceat(found, starts)
        # A chunk is two stretches of one text; a text of one stretch is a chunk by itself.
        pair = np.flatnonzero((owner[:-1] == owner[1:]) & (owner[1:] >= 0))
        single = np.flatnonzero((owner >= 0) & (np.r_[-2, owner[:-1]] != owner) & (np.r_[owner[1:], -2] != owner))
        chunks = np.maximum(np.concatenate([np.maximum(best[pair], best[pair + 1]), best[single]]), 0)
        of = np.r_[owner[pair], owner[single]]
        for k in range(FILTERS):
            pooled[:, k] = np.bincount(of, chunks[:, k], len(texts))
        return self.combined(pooled / np.maximum(1, np.bincount(of, minlength=len(texts)))[:, None])

    def combined(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30)))


def sample_chunks(text: bytes) -> bytes:
    """Up to ``SAMPLE_CHUNKS`` chunks spread evenly over a text, as signs with room for the filters' reach."""
    every = signs(np.frombuffer(text + b"\0" * REACH, np.uint8))[: len(text)]
    last = max(0, -(-len(every) // HALF) - 2)
    rows = []
    for k in np.unique(np.linspace(0, last, SAMPLE_CHUNKS).round().astype(int)):
        own = every[k * HALF: (k + 2) * HALF + REACH]
        rows.append(np.pad(own, (0, 2 * HALF + REACH - len(own)), constant_values=0))
    return np.concatenate(rows).astype("<u2").tobytes()


def fit(samples: list[bytes], labels: list[int], passes: int = 14, seed: int = 7) -> ByteNetwork:
    """Train on sampled chunks.  Both classes weigh the same.  Deterministic for the same samples in the same order."""
    if not samples:
        return ByteNetwork(np.zeros((len(TAPS), 512, FILTERS), np.float32), np.zeros(FILTERS), 0.0)
    rng = np.random.default_rng(seed)
    width = 2 * HALF + REACH
    docs = [np.frombuffer(s, "<u2").reshape(-1, width) for s in samples]
    y = np.array(labels, float)
    share = np.where(y > 0, 0.5 / max(1e-9, y.mean()), 0.5 / max(1e-9, 1 - y.mean()))
    net = [rng.normal(0, 0.3, (len(TAPS), 512, FILTERS)).astype(np.float32),
           np.where(np.arange(FILTERS) % 4 == 0, 0.5, -0.5), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(docs))
        for part in np.array_split(order, max(1, len(docs) // 50)):
            chunks = np.concatenate([docs[i] for i in part])
            of = np.repeat(np.arange(len(part)), [len(docs[i]) for i in part])
            tables, weights, bias = net
            found = sum(tables[k].take(chunks[:, tap: tap + 2 * HALF], axis=0) for k, tap in enumerate(TAPS))
            found[chunks[:, : 2 * HALF] == 0] = -1e9  # beyond the end of a text
            at = found.argmax(axis=1)
            best = np.take_along_axis(found, at[:, None], axis=1)[:, 0]
            counts = np.bincount(of, minlength=len(part))[:, None]
            pooled = np.zeros((len(part), FILTERS))
            np.add.at(pooled, of, np.maximum(best, 0))
            pooled /= counts
            error = (1 / (1 + np.exp(-np.clip(pooled @ weights + bias, -30, 30))) - y[part]) * share[part] / len(part)
            back = (error[:, None] * weights / counts)[of] * (best > 0)
            slopes = [np.zeros_like(tables), pooled.T @ error + 1e-4 * weights, np.array([error.sum()])]
            rows, filters = np.arange(len(chunks))[:, None], np.arange(FILTERS)
            for k, tap in enumerate(TAPS):
                np.add.at(slopes[0][k], (chunks[rows, at + tap], filters), back)
            step += 1
            for p, g, (m, v) in zip(net, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(net[0], net[1], float(net[2][0]))


def held_out(key: Column | str) -> Column:
    """Rows whose labels are never trained on: a fixed quarter of the ids."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> ByteNetwork:
    """Fit on at most ``sample`` labelled texts of each class, chosen by a hash of their id and never held out.

    Rows without a label or id are not used.  Without any usable row, every text scores 0.5.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(key)).select(
        F.col(key).alias("_id"), F.col(label).alias("_label"))
    chosen = [usable.where(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(sample) for k in (0, 1)]

    @F.pandas_udf("binary")
    def chunks(texts: pd.Series) -> pd.Series:
        return pd.Series([sample_chunks((t or "").encode("utf-8", "replace")) for t in texts])

    picked = chosen[0].unionByName(chosen[1])  # at most twice the sample, so it may be broadcast
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(picked), "_id").select(
        "_id", "_label", chunks("_text").alias("_chunks")).collect()
    rows = sorted((r for r in rows if r["_chunks"]), key=lambda r: r["_id"])
    return fit([bytes(r["_chunks"]) for r in rows], [r["_label"] for r in rows])


def score(text: Column | str, network: ByteNetwork) -> Column:
    """Quality between 0 and 1, from nothing but the text.  NULL counts as empty text."""

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        encoded = ((t or "").encode("utf-8", "replace") for t in texts)
        return pd.Series(np.concatenate([network.scores(own) for own in groups(encoded)] or [np.zeros(0)]))

    return probability.asNondeterministic()(text)
