"""Near-duplicate documents by SimHash: fingerprints of three-word shingles that differ in few bits.

Two fingerprints within three bits of each other are found by meeting in the middle. The 64 bits
are cut into three parts. Wherever two fingerprints differ, some part holds one of the differing
bits, so outside that part at most two bits differ, and the two meet half-way: every fingerprint
emits, for each part left out, its other bits and all variants of them with one bit changed. Rows
of one variant are shuffled together, and their left-out parts decide which of them are linked.

Copies of a text share a fingerprint and emit once. A variant that many fingerprints share gives
few links for each of them, never all pairs: those with equal left-out parts differ in two bits at
most, so each is linked with the smallest of them, and such groups are linked where their left-out
parts are neighbours. A variant has at most 2^22 left-out parts, which bounds what a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.components import connected_components
from roadsense.session import cut_lineage

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
#: Bits of the three parts, from the lowest bit up.
PARTS = ((0, 22), (22, 43), (43, 64))
#: Shingles whose bits are counted at a time, and rows of variants that are compared at a time.
COUNTED, COMPARED = 1 << 16, 1 << 19
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ONE = np.uint64(1)
_WIDEST = max(high - low for low, high in PARTS)


def simhash(text: bytes) -> int:
    """The fingerprint of a UTF-8 text: each bit as in most XXH64 hashes of its shingles, repeats counted.

    Words are cut at ASCII white space and lower-cased in A-Z. Fewer than three words are one
    shingle; a text without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends])[: max(1, len(words) - SHINGLE_WORDS + 1)]
    ends = (ends[SHINGLE_WORDS - 1 :] if len(words) >= SHINGLE_WORDS else ends[-1:]) - 1
    count = np.zeros(64, np.int64)
    for at in range(0, len(starts), COUNTED):
        spans = zip(starts[at : at + COUNTED].tolist(), ends[at : at + COUNTED].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * count > len(starts)).tolist())


def fingerprint(text: Column) -> Column:
    """The 64 bits of each text's fingerprint as a bigint; null counts as a text without words."""

    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        return pa.array(np.array([simhash(t.as_py() or b"") for t in texts], np.uint64).view(np.int64))

    return of_texts(text)


def _other_bits(prints: np.ndarray, low: np.ndarray | np.uint64, high: np.ndarray | np.uint64) -> np.ndarray:
    """The bits outside a part, pushed together."""
    return (prints & ((_ONE << low) - _ONE)) | (prints >> (high - _ONE) >> _ONE) << low


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and part left out: the other bits, as they are and with each one changed."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        for part, (low, high) in enumerate(PARTS):
            others = _other_bits(prints, np.uint64(low), np.uint64(high)) | np.uint64(part << 62)
            changes = np.array([0, *(1 << k for k in range(64 - high + low))], np.uint64)
            columns = (others[:, None] ^ changes).ravel(), np.repeat(prints, len(changes))
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["variant", "fingerprint"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each variant; rows come in the order of variants."""
    waiting, size, enough = [], 0, COMPARED
    for batch in batches:
        waiting.append(np.stack([batch[0].to_numpy(), batch[1].to_numpy()]).view(np.uint64))
        size += batch.num_rows
        if size >= enough:
            rows = np.concatenate(waiting, axis=1)
            last = int(np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))[-1])  # this variant may go on
            yield _links(*rows[:, :last])
            waiting, size = [rows[:, last:]], size - last
            enough = COMPARED + 2 * size
    if waiting:
        yield _links(*np.concatenate(waiting, axis=1))


def _links(variants: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Links that connect all fingerprints of a variant with three differing bits at most."""
    starts = np.flatnonzero(np.append(True, variants[1:] != variants[:-1])[: len(variants)])
    sizes = np.diff(np.append(starts, len(variants)))
    group = np.repeat(np.arange(len(starts), dtype=np.uint64), sizes)
    shared = np.repeat(sizes > 1, sizes)
    variants, prints, group = variants[shared], prints[shared], group[shared]
    part = (variants >> np.uint64(62)).astype(np.int64)
    low, high = np.array(PARTS, np.uint64)[part].T
    left_out = prints >> low & ((_ONE << (high - low)) - _ONE)
    place = group << np.uint64(_WIDEST) | left_out
    found = _neighbours(place, prints)
    # Where all three differing bits are in one part, the others are equal, and the parts meet half-way.
    exact = variants == (_other_bits(prints, low, high) | variants >> np.uint64(62) << np.uint64(62))
    exact[exact] = np.bincount(group[exact].astype(np.int64))[group[exact].astype(np.int64)] > 1
    changes = np.array([0, *(1 << k for k in range(_WIDEST))], np.uint64)
    found += _neighbours((place[exact][:, None] ^ changes).ravel(), np.repeat(prints[exact], len(changes)))
    a, b = np.concatenate(found, axis=1)
    near = (a != b) & (np.bitwise_count(a ^ b) <= MOST_BITS)
    links = np.unique(np.stack([a[near], b[near]], axis=1), axis=0).view(np.int64) if near.any() else np.zeros((0, 2), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _neighbours(place: np.ndarray, prints: np.ndarray) -> list[np.ndarray]:
    """Links of each fingerprint with the first at its place, and of the firsts of places one bit apart."""
    order = np.argsort(place, kind="stable")
    place, prints = place[order], prints[order]
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
    places, firsts = place[starts], prints[starts]
    found = [np.stack([np.repeat(firsts, np.diff(np.append(starts, len(place)))), prints])]
    for bit in (_ONE << np.uint64(k) for k in range(_WIDEST)):
        lower = np.flatnonzero((places & bit) == 0)
        at = np.searchsorted(places, places[lower] | bit)
        met = np.append(places, 0)[at] == places[lower] | bit
        found.append(np.stack([firsts[lower[met]], firsts[at[met]]]))
    return found


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Link documents whose fingerprints differ in three bits or fewer.

    documents: doc_id and text, other columns are ignored. Returns for each row doc_id, fingerprint
    (16 hexadecimal digits) and component_id, the smallest doc_id that links reach, itself included.
    Texts without words have fingerprint 0 and are linked like any other. A null doc_id has no
    component. Rows that share a doc_id are separate texts, each in the component of its own links.
    """
    prints = cut_lineage(documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")))
    known = prints.where("doc_id is not null")
    variants = known.select("fingerprint").distinct().mapInArrow(_variants, "variant bigint, fingerprint bigint")
    links = variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(_meet, "a bigint, b bigint")
    firsts = known.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = firsts.join(connected_components(links).withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    groups = groups.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    least = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = groups.join(least, "group").select("fingerprint", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return prints.join(found, "fingerprint", "left").select("doc_id", text.alias("fingerprint"), component.alias("component_id"))
