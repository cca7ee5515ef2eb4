"""Hashes of the words of many texts at once, with NumPy.

Words end at ASCII white space and are compared after lower-casing A-Z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _random.integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def joined(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, a line end after each, and each text's first place (and the end)."""
    raw = [t.encode("utf-8", "replace") if t else b"" for t in texts.to_pylist()]
    starts = np.zeros(len(raw) + 1, np.int64)
    np.cumsum([len(r) + 1 for r in raw], out=starts[1:])
    return LOWER[np.frombuffer(b"\n".join([*raw, b""]), np.uint8)], starts


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word, and for each text the number of its first word (and the end)."""
    inside = ~SPACE[data]
    first = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]])) if len(data) else np.zeros(0, np.int64)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    last = np.flatnonzero(inside & np.concatenate([~inside[1:], [True]])) + 1
    # Sum of byte values times powers of an odd base, counted from the word's start.
    length = last - first
    begin = np.cumsum(length) - length
    power = np.full(int(length.max()), _BASE)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    letters = data[inside]
    terms = _BYTE[letters] * power[np.arange(len(letters)) - np.repeat(begin, length)]
    return mixed(np.add.reduceat(terms, begin)), np.searchsorted(first, starts)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in order; sorting is faster here than the hashing of ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def places(keys: np.ndarray, among: np.ndarray, bits: int = 22) -> np.ndarray:
    """Where each of ``keys`` stands in the sorted distinct ``among``, which holds them all.

    A table by hash answers most at once; only clashing keys are searched for.
    """
    slot = lambda x: (x * _BASE) >> np.uint64(64 - bits)
    table = np.zeros(1 << bits, np.int32)
    table[slot(among)] = np.arange(len(among), dtype=np.int32)
    found = table[slot(keys)]
    missed = np.flatnonzero(among[found] != keys) if len(among) else np.zeros(0, np.int64)
    found[missed] = np.searchsorted(among, keys[missed])
    return found


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring words (fewer words than that: one hash of them all)."""
    n = max(1, len(words) - width + 1) if len(words) else 0
    out = np.full(n, min(width, len(words)), np.uint64)
    for j in range(min(width, len(words))):
        out = out + words[j:j + n] * _PLACE[j]
    return mixed(out)


def pack(sorted_keys: np.ndarray) -> bytes:
    """Sorted keys as differences, equal bytes side by side, which compresses well."""
    steps = np.diff(sorted_keys, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)
