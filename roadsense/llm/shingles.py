"""Sets of word shingles of many texts at once, as 64-bit hashes.

A text is lower-cased in A-Z and cut into words at ASCII white space. Its set holds the distinct
runs of five words; a shorter text is one run of all its words, and a text without words has an
empty set. Texts are handled in slices of about a megabyte, whole texts always, so memory follows
the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)


@dataclass
class ShingleSets:
    """Distinct shingle hashes of consecutive texts, sorted within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of consecutive texts and the offsets between them, null texts as empty ones."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the offsets of each text's words."""
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    starts[firsts] = inside[firsts]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = _LOWER[data] * inside * _powers(_BASE, len(data))
    hashes = np.add.reduceat(letters, starts) * _powers(_BASE_INVERSE, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> ShingleSets:
    """The shingle sets of consecutive texts."""
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    runs = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    ends = np.cumsum(runs)
    text = np.repeat(np.arange(len(runs)), runs)
    first = bounds[text] + np.arange(len(text)) - (ends - runs)[text]
    hashes = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        within = first + k < bounds[text + 1]
        hashes = hashes * _BASE + np.where(within, padded[first + k], np.uint64(k))
    hashes = mix(hashes)
    for a, b in zip(ends - runs, ends, strict=True):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return ShingleSets(hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[np.concatenate([[0], ends])])
