"""Words of whole texts as 64-bit hashes, computed over Arrow buffers without a Python object per word.

A word is a run of bytes other than space and the control characters tab to
carriage return. Hashes depend only on a word's bytes, never on the process
or machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 1 << 64)
_SLICE = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that near values give unrelated ones."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(lower: bool, seed: int) -> np.ndarray:
    """A random value for each byte; with lower, A to Z share those of a to z."""
    table = mix((np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 8)) * np.uint64(_RADIX))
    if lower:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@dataclass
class Words:
    """Words of a batch of texts: hash and byte span of each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offset at which each begins (one more than there are texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, seed: int = 0) -> np.ndarray:
    """Hash of each byte span; spans are in order and do not overlap."""
    table, out, at = _byte_values(lower, seed), np.empty(len(starts), np.uint64), 0
    powers, inverse = _powers(_RADIX, _SLICE), _powers(_INVERSE, _SLICE)
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + _SLICE, "right")))
        part = data[low : ends[upto - 1]]
        if len(part) > len(powers):
            powers, inverse = _powers(_RADIX, len(part)), _powers(_INVERSE, len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * powers[: len(part)], out=sums[1:])
        begin = starts[at:upto] - low
        out[at:upto] = (sums[ends[at:upto] - low] - sums[begin]) * inverse[np.minimum(begin, len(inverse) - 1)]
        at = upto
    return mix(out + (ends - starts).astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = False, seed: int = 0) -> Words:
    """The words of each text; with lower, A to Z count as a to z."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_WHITE[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(span_hashes(data, starts, ends, lower, seed), starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive values; none if there are fewer."""
    if len(hashes) < n:
        return hashes[:0]
    size = len(hashes) - n + 1
    total = hashes[:size].copy()
    for k in range(1, n):
        total *= np.uint64(_RADIX)
        total += hashes[k : k + size]
    return mix(total)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-word shingles; a shorter text is one shingle, an empty one has none."""
    return np.unique(window_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes
