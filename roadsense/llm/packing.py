"""Pack tokenised documents into fixed windows with little padding.

A document is cut every ``window`` tokens, so only its last piece is shorter. The histogram of
piece lengths (one number for each length, whatever the data) is packed by non-negative least
squares: combinations of up to three lengths that fill a window exactly are enumerated, repeat
counts are solved against the histogram and rounded down, and what remains is packed greedily,
longest piece first. The plan says which ranks of each length go where; pieces are ranked in
hashed groups, so that one frequent length is no burden for a single task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsense.llm.bpe import BpeTokenizer
from roadsense.session import cut_lineage

WINDOW = 1024
END_OF_TEXT = 0
#: Pieces of one length that one task ranks.
RANKED_ROWS = 200_000
_PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint>>"


def token_pieces(documents: DataFrame, tokenizer: BpeTokenizer, window: int = WINDOW) -> DataFrame:
    """The pieces of each document: doc_id, doc_tokens, start, length and ids_crc32.

    A document is its token ids and the id 0; a null text is empty. The checksum covers the
    piece's ids as unsigned little-endian 32-bit integers.
    """

    def cut(lists: pa.Array) -> pa.Array:
        return pa.array([list(_cut(ids, window)) for ids in lists], pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    cut.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    cuts = documents.select("doc_id", F.arrow_udf(cut, _PIECES)(tokenizer.library_ids(F.col("text"))).alias("pieces"))
    total = F.element_at("pieces", -1)
    return cuts.select("doc_id", (total["start"] + total["length"]).alias("doc_tokens"), F.inline("pieces"))


def _cut(ids: pa.ListScalar, window: int) -> Iterator[dict]:
    tokens = np.append(ids.values.to_numpy().view(np.uint32), np.uint32(END_OF_TEXT)).astype("<u4")
    for start in range(0, len(tokens), window):
        piece = tokens[start : start + window]
        yield {"start": start, "length": len(piece), "ids_crc32": zlib.crc32(piece.tobytes())}


def combinations(window: int) -> np.ndarray:
    """Lengths that fill a window: alone, in all pairs, and in triples of five shapes; padded with 0."""
    found = {(window, 0, 0)} | {(window - a, a, 0) for a in range(1, window // 2 + 1)}
    for a in range(1, window // 3 + 1):
        for shape in range(5):
            b = a + round(shape / 4 * ((window - a) // 2 - a))
            found.add(tuple(sorted((a, b, window - a - b), reverse=True)))
    return np.array(sorted(found))


def solve_repeats(lengths: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeat counts x that bring the pieces used closest to the histogram.

    Accelerated projected gradient on the squared difference; histogram[n] counts length n, and
    length 0 stands for an unused place.
    """

    def pieces(x: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(column, x, len(histogram)) for column in lengths.T)
        used[0] = 0
        return used

    def gradient(difference: np.ndarray) -> np.ndarray:
        return difference[lengths].sum(1)

    direction = np.ones(len(lengths))
    for _ in range(30):
        direction = gradient(pieces(direction))
        steepest = np.linalg.norm(direction)
        direction /= steepest
    x = ahead = np.zeros(len(lengths))
    pace = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - gradient(pieces(ahead) - histogram * (np.arange(len(histogram)) > 0)) / (1.05 * steepest))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - x)
        x, pace = new, next_pace
    return x


def plan_packing(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths with their repeat counts, which use every piece of the histogram once."""
    left = np.zeros(window + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = []
    lengths = combinations(window)
    for combination, repeats in zip(lengths, np.floor(solve_repeats(lengths, left)).astype(np.int64), strict=True):
        own = tuple(int(n) for n in combination if n)
        repeats = min(int(repeats), *(int(left[n]) // own.count(n) for n in own))
        if repeats:
            plan.append((own, repeats))
            for n in own:
                left[n] -= repeats
    while left.any():
        own, room, spare = [], window, left.copy()
        while room and (fits := np.flatnonzero(spare[: room + 1])).size:
            own.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= own[-1]
        repeats = min(int(left[n]) // own.count(n) for n in set(own))
        plan.append((tuple(own), repeats))
        for n in own:
            left[n] -= repeats
    return plan


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece its place: sequence_id and offset are added to the columns of token_pieces()."""
    pieces = cut_lineage(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    sequences, ranks, places = 0, dict.fromkeys(histogram, 0), []
    for lengths, repeats in plan_packing(histogram, window) if histogram else []:
        offset = 0
        for length in lengths:
            places.append((length, ranks[length], ranks[length] + repeats, sequences, offset))
            ranks[length] += repeats
            offset += length
        sequences += repeats
    spark = pieces.sparkSession
    plan = spark.createDataFrame(places, "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, offset bigint")

    groups = 1 + max(histogram.values(), default=0) // RANKED_ROWS
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    sizes = grouped.groupBy("length", "group").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids_crc32")
    ranked = grouped.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "group"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    # The plan has a few rows for each length up to the window, however many pieces there are.
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first_rank and rank < end_rank")
    sequence = F.col("first_sequence") + F.col("rank") - F.col("first_rank")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", sequence.alias("sequence_id"), "offset")
