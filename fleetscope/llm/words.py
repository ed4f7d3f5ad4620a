"""Hashes of words and word runs (shingles) for whole batches of texts, computed on flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\v\f\r"
GROUP_BYTES = 500_000
_RNG = np.random.default_rng(20_25)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_IS_BLANK = np.isin(np.arange(256), list(BLANKS))
_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, for positions below ``n``."""
    both = []
    for base in (_STEP, pow(_STEP, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts, about ``GROUP_BYTES`` together; a longer text is a group of its own."""
    own, size = [], 0
    for text in texts:
        if own and size + len(text) > GROUP_BYTES:
            yield own
            own, size = [], 0
        own.append(text)
        size += len(text) + 1
    if own:
        yield own


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, one text after the other, and the number of words of each text.  A-Z equal a-z."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = _IS_BLANK[raw]
    edges = np.flatnonzero(np.diff(np.r_[True, blank]))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(20, (len(raw) - 1).bit_length())
    forth, back = _powers(size)
    total = np.cumsum(_BYTE_CODES[raw] * forth[: len(raw)], dtype=np.uint64)
    total = np.r_[np.uint64(0), total]
    hashes = mix((total[ends] - total[starts]) * back[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.r_[0, np.searchsorted(starts, text_ends)])


def shingles(texts: Iterable[bytes], width: int) -> Iterator[np.ndarray]:
    """Each text's set of ``width``-word runs as sorted distinct hashes.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    for own in groups(texts):
        hashes, counts = word_hashes(own)
        runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width if len(runs) else 0):
            runs = runs * np.uint64(_STEP) + hashes[k: k + len(runs)]
        runs = mix(runs)
        at = 0
        for n in counts.tolist():
            if n >= width:
                yield np.unique(runs[at: at + n - width + 1])
            elif n:
                whole = np.uint64(n)
                for h in hashes[at: at + n]:
                    whole = (np.array([whole]) * np.uint64(_STEP) + h)[0]
                yield mix(np.array([whole], np.uint64))
            else:
                yield runs[:0]
            at += n
