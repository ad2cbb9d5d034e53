"""How text filters interact: what each removes, repeats or loses in every order of applying them.

Four filters look at one text alone. The fifth removes texts that also stand in a document with a
smaller doc_id, anywhere in the table. It finds them in radix tries: texts are partitioned by ranges
of their beginnings, whose bounds follow the texts, and each range inserts its whole texts into a
compressed trie that holds the smallest doc_id where a text ends.

Every document is thereby reduced to a mask with one bit for each filter it fails. All figures of
all orders follow from the number of documents of each mask.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.shingles import text_slices

#: A: short, B: repetitive, C: many capitals, D: odd signs, E: copy of another document's text.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
ODD_SIGNS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
#: Bytes of text in one trie, about.
TRIE_BYTES = 32 << 20
#: Letters of a beginning, the most ranges of beginnings, and beginnings drawn for each of them to set its bounds.
BEGINNING = 64
MOST_RANGES = 4_000
DRAWN = 50
#: Different texts that a task remembers to tell copies before the shuffle.
REMEMBERED = 1_000_000


class _Node:
    """The signs that lead here from the node above, the nodes below by first sign, and the smallest id that ends here."""

    __slots__ = ("signs", "below", "least")

    def __init__(self, signs: bytes):
        self.signs, self.below, self.least = signs, {}, None


class RadixTrie:
    """Whole texts with the smallest id of each."""

    def __init__(self):
        self._top = _Node(b"")

    def insert(self, text: bytes, number: int) -> _Node:
        """Add a text, and return the node where it ends; that stays its node whatever is added later."""
        node, at = self._top, 0
        while at < len(text):
            below = node.below.get(text[at])
            if below is None:
                below = node.below[text[at]] = _Node(text[at:])
            shared = _shared(below.signs, text, at)
            if shared < len(below.signs):
                fork = node.below[text[at]] = _Node(below.signs[:shared])
                below.signs = below.signs[shared:]
                fork.below[below.signs[0]] = below
                below = fork
            node, at = below, at + shared
        node.least = number if node.least is None else min(node.least, number)
        return node


def _shared(signs: bytes, text: bytes, at: int) -> int:
    """How many signs agree with the text from at on."""
    if text.startswith(signs, at):
        return len(signs)
    low, high = 0, min(len(signs), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(signs[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def text_faults(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The masks of consecutive UTF-8 texts under the filters that look at one text alone."""
    raw, bounds = data.tobytes(), offsets.tolist()
    words, distinct = np.zeros((2, len(bounds) - 1), np.int64)
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        parts = raw[a:b].split()  # bytes are cut at the same ASCII white space as words
        words[k], distinct[k] = len(parts), len(set(parts))

    def total(signs: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(signs)])[offsets])

    capitals, letters = total((data >= 65) & (data <= 90)), total((data & 0xC0) != 0x80)
    odd = np.zeros(256, bool)
    odd[list(ODD_SIGNS)] = True
    faults = [words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words, 100 * capitals > MOST_CAPITALS_PERCENT * letters, total(odd[data]) > 0]
    return sum(fault.astype(np.int32) << bit for bit, fault in enumerate(faults))


def _range_bounds(documents: DataFrame) -> tuple[list[bytes], int]:
    """Beginnings that cut the texts into ranges of even size, and the number of tries for each range.

    A beginning that many texts share may stand in the list several times.
    """
    size = documents.agg(F.sum(F.octet_length("text")), F.count("text")).first()
    tries = 1 + (size[0] or 0) // TRIE_BYTES
    ranges = min(tries, MOST_RANGES)
    if ranges == 1:
        return [], 1
    drawn = documents.where("text is not null").select(F.left("text", F.lit(BEGINNING))).sample(min(1.0, DRAWN * ranges / size[1]), seed=1)
    beginnings = sorted(r[0].encode() for r in drawn.collect())
    return [beginnings[k * len(beginnings) // ranges] for k in range(1, ranges) if beginnings], -(-tries // ranges)


def _trie_of(text: bytes, name: int, bounds: list[bytes], tries: int) -> int:
    """The number of the trie for a text; name, a hash of it, decides where its beginning leaves a choice."""
    beginning = text[: 4 * BEGINNING].decode(errors="ignore")[:BEGINNING].encode()
    low, high = bisect_left(bounds, beginning), bisect_right(bounds, beginning)
    return (low + 1 + name % (high - low) if high > low else low) * tries + name // MOST_RANGES % tries


def document_masks(documents: DataFrame) -> DataFrame:
    """doc_id, part and mask of every document: bit k is set if it fails filter k of FILTERS.

    documents: doc_id, text and part. A null text counts as empty. A null doc_id is larger than any
    other, and the documents without one are no copies of each other. Rows that repeat a doc_id and its
    text fail or pass together.
    """
    bounds, tries = _range_bounds(documents)
    last = np.iinfo(np.int64).max

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The smallest id of each text that this task has met: any copy with a larger one needs no trie.
        smallest: dict[bytes, int] = {}
        for batch in batches:
            ids = batch["doc_id"].fill_null(last).to_numpy()
            masks = [np.zeros(0, np.int32), *(text_faults(*part) for part in text_slices(batch["text"]))]
            masks = np.concatenate(masks)
            texts = batch["text"].cast(pa.large_binary())
            ranges, sent = np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
            if len(smallest) > REMEMBERED:
                smallest.clear()
            for k in np.argsort(ids, kind="stable").tolist():
                text = texts[k].as_py() or b""
                name = blake2b(text, digest_size=16).digest()
                if smallest.get(name, last) < ids[k]:
                    masks[k] |= COPY
                    sent[k] = False
                    ranges[k] = -1 - ids[k] % (tries * (len(bounds) + 1))  # dealt evenly
                else:
                    smallest[name] = int(ids[k])
                    ranges[k] = _trie_of(text, int.from_bytes(name[:8]), bounds, tries)
            texts = pa.array([texts[k].as_py() or b"" if s else None for k, s in enumerate(sent.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(masks), texts, pa.array(ranges)], ["doc_id", "part", "mask", "text", "range"])

    def find_copies(rows: pa.Table) -> pa.Table:
        trie, masks = RadixTrie(), rows["mask"].to_numpy().copy()
        ids = rows["doc_id"].fill_null(last).to_pylist() if len(rows) else []
        ends = [None if text is None else trie.insert(text, number) for text, number in zip(_values(rows["text"]), ids)]
        copies = [end is not None and end.least < number for end, number in zip(ends, ids)]
        masks[copies] |= COPY
        return pa.table({"doc_id": rows["doc_id"], "part": rows["part"], "mask": masks})

    judged = documents.select(F.col("doc_id").cast("bigint"), "text", "part").mapInArrow(judge, "doc_id bigint, part string, mask int, text binary, range bigint")
    return judged.groupBy("range").applyInArrow(find_copies, "doc_id bigint, part string, mask int")


def _values(column: pa.ChunkedArray) -> Iterator[bytes | None]:
    return (value.as_py() for chunk in column.chunks for value in chunk)


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures of every part, order of the five filters and step.

    documents: doc_id, text and part (null: empty text). labels: doc_id, quality and toxic; a repeated
    doc_id counts as labelled 1 if any of its rows is, and documents without a row have no labels.

    Returns part, filter_order, step (from 1; its filter is that letter of the order) and the documents
    kept after the step, removed by it, redundant (failing its filter, but removed earlier),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed by it, with quality or
    toxic 1), and shapley: the filter's removals at any step, added up over all orders. Parts without
    documents have no rows.
    """
    masks = document_masks(documents.withColumn("part", F.coalesce(F.col("part").cast("string"), F.lit(""))))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = masks.join(known, "doc_id", "left").groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    steps = [(order, k + 1, FILTERS.index(letter), sum(1 << FILTERS.index(x) for x in order[:k])) for order in map("".join, permutations(FILTERS)) for k, letter in enumerate(order)]
    table = F.array(*[F.struct(F.lit(order).alias("filter_order"), F.lit(step).alias("step"), F.lit(1 << bit).alias("own"), F.lit(earlier).alias("earlier")) for order, step, bit, earlier in steps])
    rows = counts.select("*", F.explode(table).alias("s")).select("part", "mask", "n", "good", "toxic", "s.*")
    fails, before = F.col("mask").bitwiseAND(F.col("own")) != 0, F.col("mask").bitwiseAND(F.col("earlier")) != 0
    orders = len(steps) // len(FILTERS)
    figures = {
        "kept": (~fails & ~before, F.col("n")),
        "removed": (fails & ~before, F.col("n")),
        "redundant": (fails & before, F.col("n")),
        "unique_fails": (F.col("mask") == F.col("own"), F.col("n")),
        "good_lost": (fails & ~before, F.col("good")),
        "toxic_lost": (fails & ~before, F.col("toxic")),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        "shapley": (fails, F.expr(f"n * ({orders} div bit_count(mask))")),
    }
    sums = [F.coalesce(F.sum(F.when(which, value)), F.lit(0)).cast("bigint").alias(name) for name, (which, value) in figures.items()]
    return rows.groupBy("part", "filter_order", "step").agg(*sums)
