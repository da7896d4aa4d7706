"""Hashes of all words of a batch of texts, computed on whole arrays instead of word by word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled at a time; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(32))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, ``n`` of them at least."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range: equal contents have equal hashes wherever they stand."""
    up, down = _power_tables(len(values) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    rows: slice  # the texts' rows in their batch
    hashes: np.ndarray  # one per word
    first: np.ndarray  # the number of each text's first word, and the number of words at the end


def hashed_words(texts: pa.Array, lower: bool = False, bare: bool = False) -> Iterator[Words]:
    """The words (runs of anything but ASCII white space) of whole texts, in chunks; a null text has none.

    With ``lower``, the letters A to Z count as lower case.  With ``bare``, all ASCII but letters and digits separates words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + CHUNK_BYTES, "right")) - 1)
        to = min(to, len(texts))
        part, inner = data[edges[at]:edges[to]], edges[at:to + 1] - edges[at]
        letter = ~(_NOT_WORD if bare else _SPACE)[part]
        before = np.concatenate(([False], letter[:-1])) if len(part) else letter
        before[inner[:-1][inner[:-1] < len(part)]] = False
        starts = np.flatnonzero(letter & ~before)
        after = np.concatenate((letter[1:], [False])) if len(part) else letter
        after[inner[1:][inner[1:] > 0] - 1] = False
        ends = np.flatnonzero(letter & ~after) + 1
        values = _BYTE_VALUES[_LOWER[part] if lower else part]
        yield Words(slice(at, to), range_hashes(values, starts, ends), np.searchsorted(starts, inner))
        at = to
