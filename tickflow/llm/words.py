"""Words of a text as 64-bit hashes, and hashes of word windows, computed in NumPy."""

from __future__ import annotations

import string

import numpy as np
from xxhash import xxh3_64_intdigest

PUNCTUATION = string.punctuation.encode()
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
ODD = np.uint64(0xBF58476D1CE4E5B9)
ODD2 = np.uint64(0x94D049BB133111EB)


def raw_bytes(text: str | None) -> bytes:
    """The text in UTF-8; null counts as empty."""
    return (text or "").encode("utf-8", "replace")


def plain_words(text: str | None) -> list[bytes]:
    """Words without case and ASCII punctuation, so that edits of either do not tell texts apart."""
    return raw_bytes((text or "").lower()).translate(None, PUNCTUATION).split()


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * ODD
    h = (h ^ (h >> np.uint64(27))) * ODD2
    return h ^ (h >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter text is one run of all its words."""
    size = min(size, len(hashes))
    if not size:
        return hashes[:0]
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = out * ODD + hashes[i:i + count]
    return mix(out)


def numbered(hashes: np.ndarray) -> np.ndarray:
    """Multisets along the last axis as sets: equal hashes get a number each, from 0, which enters the result."""
    hashes = np.sort(hashes)
    place = np.arange(hashes.shape[-1])
    starts = np.broadcast_to(place, hashes.shape).copy()
    starts[..., 1:][hashes[..., 1:] == hashes[..., :-1]] = 0
    copy = place - np.maximum.accumulate(starts, axis=-1)
    return mix(hashes + copy.astype(np.uint64) * GOLDEN)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each run of ``size`` values along the last axis, in log2(size) steps."""
    size = min(size, values.shape[-1])
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[..., :-step], values[..., step:])
        done += step
    return values
