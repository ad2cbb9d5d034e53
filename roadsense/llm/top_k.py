"""Exact top-k search by inner product: a ball tree in every shard, searched by branch and bound.

A ball with centre c and radius r holds no vector whose product with q exceeds q.c + |q| r. A query
enters the child with the higher bound first, and leaves out every node whose bound is below its
k-th best score so far. The first shard is searched alone, then ever more shards at a time; each
time the queries bring along the k-th score of all shards before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsense.session import cut_lineage

#: Vectors in one tree, and queries that one task puts to it.
SHARD_ROWS = 50_000
QUERY_ROWS = 1_000_000
#: Shards searched next, for each that is done.
SHARDS_NEXT = 16
BALL_ROWS = 256
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_steps(embedding: Column, steps: int = 64) -> Column:
    """Each component times steps, rounded down; null for vectors with null or non-finite components."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k highest inner products of every query with the other vectors.

    vectors: vec_id and vector (array<bigint>); rows where either is null take no part. is_query
    picks the queries among them. Rows with a query's own vec_id are no candidates for it; vectors
    of different lengths are compared as if filled up with zeros. Ties go to the smaller vec_id.
    Where a vec_id repeats, its greatest vector is the query, and each row is a candidate of its own.
    Returns query_id, rank (from 1), vec_id and score.
    """
    rows = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
    counts = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = 1 + counts[0] // SHARD_ROWS, 1 + counts[1] // QUERY_ROWS
    stored = rows.select("vec_id", "vector", F.lit(False).alias("asks"), F.lit(None).cast("bigint").alias("least"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), _numbers(0, blocks).alias("block"))
    queries = rows.where("asks").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    asked = queries.withColumn("least", F.lit(None).cast("bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found, first = None, 0
    while first < shards:
        last = min(shards, 1 + SHARDS_NEXT * first)
        asking = asked.select("vec_id", "vector", F.lit(True).alias("asks"), "least", _numbers(first, last).alias("shard"), F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).alias("block"))
        both = stored.where((F.col("shard") >= first) & (F.col("shard") < last)).unionByName(asking)
        both = both.withColumn("tree", F.col("shard") * blocks + F.col("block")).drop("shard", "block")
        new = both.repartition("tree").sortWithinPartitions("tree", "asks").mapInArrow(partial(search_trees, k=k), _FOUND)
        found = new if found is None else found.select("query_id", "vec_id", "score").union(new)
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if last < shards:
            found = cut_lineage(found)
            asked = queries.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least")), "vec_id", "left")
        first = last
    return found.select("query_id", "rank", "vec_id", "score")


def _numbers(first: int, end: int) -> Column:
    """A row for each number from first up to end."""
    return F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(end - 1).cast("bigint")))


def search_trees(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Build a tree of each run of stored vectors, and put the queries that follow to it, batch by batch."""
    own, tree = None, None
    for (number, asks), parts in groupby(_runs(batches), key=lambda run: run[0]):
        if not asks:
            own, tree = number, BallTree(pa.Table.from_batches([part for _, part in parts]))
        elif number == own:
            for _, part in parts:
                yield from tree.search(pa.Table.from_batches([part]), k).to_batches()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Cut batches where the tree changes, or stored vectors end and queries begin."""
    for batch in batches:
        if batch.num_rows:
            trees, asks = batch["tree"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = 1 + np.flatnonzero((np.diff(trees) != 0) | (asks[1:] != asks[:-1]))
            for start, end in zip([0, *cuts], [*cuts, len(trees)], strict=True):
                yield (int(trees[start]), bool(asks[start])), batch.slice(start, end - start)


def _matrix(vectors: pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """Vectors as rows of at least ``width`` numbers, filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(width, sizes.max())))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


class BallTree:
    """Vectors in nested balls, each split at the median of its widest component until it is small."""

    def __init__(self, table: pa.Table):
        self.ids, self.vectors = table["vec_id"].to_numpy(), _matrix(table["vector"])
        self.root = self._ball(np.arange(len(self.ids)))

    def _ball(self, rows: np.ndarray) -> tuple:
        """Centre, radius, rows (of a leaf) and the two balls inside (of others)."""
        own = self.vectors[rows]
        centre = own.mean(0)
        radius = np.sqrt(((own - centre) ** 2).sum(1).max())
        if len(rows) <= BALL_ROWS:
            return centre, radius, rows, ()
        half = len(rows) // 2
        order = rows[np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], half)]
        return centre, radius, None, (self._ball(order[:half]), self._ball(order[half:]))

    def search(self, table: pa.Table, k: int) -> pa.Table:
        """The k best vectors for each query, without those below the score in ``least``."""
        width = self.vectors.shape[1]
        queries, query_ids = _matrix(table["vector"], width)[:, :width], table["vec_id"].to_numpy()
        norms = np.sqrt((queries**2).sum(1))
        least = table["least"].fill_null(np.iinfo(np.int64).min).to_numpy().astype(float)
        best = np.repeat(least[:, None], k, axis=1)  # scores in rising order, so the first is the k-th
        found = [(np.empty(0, int), np.empty(0, np.int64), np.empty(0))]

        def bound(ball: tuple, asking: np.ndarray) -> np.ndarray:
            highest = queries[asking] @ ball[0] + norms[asking] * ball[1]
            return highest + 1e-9 * np.abs(highest) + 1e-6

        def visit(ball: tuple, asking: np.ndarray, bounds: np.ndarray) -> None:
            asking = asking[bounds >= best[asking, 0]]
            if not len(asking):
                return
            _, _, rows, inside = ball
            if inside:
                left, right = inside
                to_left, to_right = bound(left, asking), bound(right, asking)
                first = to_left >= to_right
                visit(left, asking[first], to_left[first])
                visit(right, asking, to_right)
                visit(left, asking[~first], to_left[~first])
                return
            scores = queries[asking] @ self.vectors[rows].T
            scores[query_ids[asking][:, None] == self.ids[rows]] = -np.inf
            q, r = np.nonzero((scores >= best[asking, :1]) & (scores > -np.inf))
            found.append((asking[q], self.ids[rows[r]], scores[q, r]))
            both = np.concatenate([best[asking], scores], axis=1)
            best[asking] = np.sort(np.partition(both, both.shape[1] - k, axis=1)[:, -k:], axis=1)

        everyone = np.arange(len(queries))
        visit(self.root, everyone, bound(self.root, everyone))
        q, vec_id, score = (np.concatenate(x) for x in zip(*found, strict=True))
        kept = score >= best[q, 0]
        q, vec_id, score = q[kept], vec_id[kept], score[kept]
        order = np.lexsort((vec_id, -score, q))
        q, vec_id, score = q[order], vec_id[order], score[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < k
        return pa.table({"query_id": query_ids[q[kept]], "vec_id": vec_id[kept], "score": score[kept].astype(np.int64)})
