"""Sets of hashed five-word shingles, computed for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes of text that are hashed together; longer texts are cut between words.
STEP = 1 << 20
_SEEDS = np.random.default_rng(5)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
#: A random 64-bit number for every byte; A-Z count as a-z.
_BYTE = _SEEDS.integers(1, 2 ** 64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _SEEDS.integers(1, 2 ** 64, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = powers(_BASE, STEP + 1), powers(pow(_BASE, -1, 2 ** 64), STEP + 1)


def _hash_part(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and where each starts; no word crosses a position in ``cuts``.

    A word is a polynomial in its bytes. Running sums give every word's value
    shifted by its position, which the inverse power takes back.
    """
    inside = ~_SEPARATOR[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = (_UP, _DOWN) if len(data) <= STEP else (powers(_BASE, len(data)), powers(pow(_BASE, -1, 2 ** 64), len(data)))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE[data] * up[:len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _long_text(data: np.ndarray) -> np.ndarray:
    found = []
    while len(data) > STEP:
        gaps = np.flatnonzero(_SEPARATOR[data[:STEP]])
        if not len(gaps):  # one word fills the whole step
            gaps = np.flatnonzero(_SEPARATOR[data])
            gaps = gaps[:1] if len(gaps) else np.array([len(data) - 1])
        found.append(_hash_part(data[:gaps[-1] + 1], np.empty(0, dtype=np.int64))[0])
        data = data[gaps[-1] + 1:]
    return np.concatenate([*found, _hash_part(data, np.empty(0, dtype=np.int64))[0]])


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + STEP, side="right")) - 1)
        j = min(j, len(texts))
        part = data[offsets[i]:offsets[j]]
        if len(part) > STEP:
            yield _long_text(part)
        else:
            hashes, starts = _hash_part(part, offsets[i:j] - offsets[i])
            bounds = np.searchsorted(starts, offsets[i:j + 1] - offsets[i])
            for a, b in zip(bounds, bounds[1:]):
                yield hashes[a:b]
        i = j


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct five-word shingles.

    A-Z count as a-z, and words are separated by the six ASCII white-space
    characters. A text of one to four words has its whole sequence as its only
    shingle; one without words has none. Two different shingles share a hash with a
    chance of 2^-64.
    """
    sets = []
    for words in _words(texts):
        n = len(words)
        if n == 0:
            sets.append(words)
        elif n < WORDS:
            sets.append(mix((words * _PLACE[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n)))
        else:
            total = words[:n - WORDS + 1] * _PLACE[0]
            for k in range(1, WORDS):
                total += words[k:n - WORDS + 1 + k] * _PLACE[k]
            sets.append(np.unique(mix(total)))
    return sets
