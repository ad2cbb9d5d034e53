"""Document fingerprints by locally consistent parsing.

A text is cut into phrases where its own letters say so. Deterministic coin tossing turns each
symbol into a small label from the lowest bit in which it differs from the symbol before it; three
tosses leave labels below 8 that still differ between neighbours, and a phrase starts at each
local maximum. A phrase is named by a hash of its symbols, and the names are parsed again as the
next level's symbols. A cut depends on a few neighbours only, so equal passages get the same
names inside, wherever they stand.

The fingerprint keeps, for each of 64 groups of names of the upper two levels, the smallest one. The share of equal places
in two fingerprints estimates how much of their phrases two texts have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadsense.llm.shingles import mix, text_slices

#: Levels of phrases; those of the second are about 10 bytes long, of the third about 30.
LEVELS = 3
PLACES = 64
EMPTY = -1
_ONE = np.uint64(1)
_BASE = 0xD1342543DE82EF95
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


def toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit position where a symbol differs from the one before, plus its bit there.

    first marks where texts start; their symbols are compared with their own complement.
    """
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = ~symbols[first]
    differ = symbols ^ before
    position = np.bitwise_count((differ & (~differ + symbols.dtype.type(1))) - symbols.dtype.type(1))
    bit = (symbols >> position.astype(symbols.dtype)).astype(np.uint8) & np.uint8(1)
    return position * np.uint8(2) + bit


def _hash_runs(symbols: np.ndarray, starts: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> np.ndarray:
    return mix(np.add.reduceat(symbols * powers[: len(symbols)], starts) * inverses[starts])


def phrase_names(symbols: np.ndarray, offsets: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of consecutive texts, and the offsets of each text's phrases."""
    fresh = np.ones(len(symbols), bool)
    fresh[1:] = symbols[1:] != symbols[:-1]
    fresh[offsets[:-1][np.diff(offsets) > 0]] = True
    if not fresh.all():  # a repeated symbol becomes one symbol, named by its length too
        starts = np.flatnonzero(fresh)
        lengths = np.diff(np.append(starts, len(symbols))).astype(np.uint64)
        symbols = np.where(lengths > 1, mix(symbols[starts] + lengths), symbols[starts])
        offsets = np.searchsorted(starts, offsets)
    first = offsets[:-1][np.diff(offsets) > 0]
    labels = toss(toss(toss(symbols, first), first), first)
    highest = np.zeros(len(symbols), bool)
    highest[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    highest[np.append(first[1:], len(symbols)) - 1] = False  # what follows a last symbol is another text
    highest[first] = True
    starts = np.flatnonzero(highest)
    return _hash_runs(symbols, starts, powers, inverses), np.searchsorted(starts, offsets)


def _numbered(symbols: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Tell the occurrences of a phrase in one text apart, so that repeated lines keep their weight."""
    order = np.lexsort((symbols, text))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (symbols[order][1:] != symbols[order][:-1]) | (text[order][1:] != text[order][:-1])
    starts = np.flatnonzero(fresh)
    names = np.empty_like(symbols)
    names[order] = mix(symbols[order] + (np.arange(len(order)) - starts[np.cumsum(fresh) - 1]).astype(np.uint64))
    return names


def _sketch(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    places = np.full((len(offsets) - 1, PLACES), np.iinfo(np.uint32).max, np.uint32)
    if not len(data):
        return places.view(np.int32)
    powers, inverses = (np.full(len(data), b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    for p in (powers, inverses):
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    symbols = _LETTERS[data]
    for level in range(1, LEVELS + 1):
        symbols, offsets = phrase_names(symbols, offsets, powers, inverses)
        if level < LEVELS - 1:
            continue
        text = np.repeat(np.arange(len(places)), np.diff(offsets))
        names = _numbered(symbols, text)
        values = np.minimum((names >> np.uint64(8)).astype(np.uint32), np.uint32(0xFFFFFFFE))
        np.minimum.at(places.reshape(-1), text * PLACES + (names >> np.uint64(58)).astype(np.int64), values)
    return places.view(np.int32)


def _fingerprints(texts: pa.Array) -> pa.Array:
    sketches = [np.zeros((0, PLACES), np.int32), *(_sketch(*part) for part in text_slices(texts))]
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * PLACES
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sketches).ravel()))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text, 64 integers; -1 is an empty place, and null counts as empty text."""
    return F.arrow_udf(_fingerprints, "array<int>")(text)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each place."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x.cast("bigint").bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of places that agree among those where either fingerprint has a name; 1 if none has."""
    pairs = F.zip_with(one, other, lambda a, b: F.when((a != EMPTY) | (b != EMPTY), (a == b).cast("int")))
    return F.when(one == other, 1.0).otherwise(F.aggregate(pairs, F.lit(0), lambda n, x: n + F.coalesce(x, F.lit(0))) / F.size(F.array_compact(pairs)))
