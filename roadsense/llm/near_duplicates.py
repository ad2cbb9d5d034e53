"""Near-duplicate documents by an inverted join of MinHash coordinates.

Texts with equal shingle sets count as one. Each set has a signature of 32 coordinates, and is
posted under every pair of coordinate and value. Two sets with the wanted similarity agree in at
least 18 coordinates, but for 2 in 100,000 such pairs, so

* a set that shares fewer than 18 of its postings with others has no partner at all, and
* two partners meet in the first postings of both, in one order by rising frequency, once all but
  17 of the 32 are taken (prefix filter).

A posting list belongs to the family of its smallest document, so a set joins few families,
however many lists they share. A family counts collisions of the signatures, skips sets that are
already connected, and confirms the rest on full sets. Families are cut into blocks of bounded
size, compared block by block, and give at most one link for each set, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.components import connected_components
from roadsense.llm.shingles import ShingleSets, mix, shingle_sets, text_slices
from roadsense.session import cut_lineage

COORDINATES = 32
MATCHES = 18
SIMILAR_PERCENT = 85
#: Shingles in one block of a family: 32 MB, or the largest set.
BLOCK_SHINGLES = 4_000_000
_SIGNATURE_TYPE = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,signature:array<int>>"
_SHINGLES_TYPE = "struct<set_a:bigint,shingles:array<bigint>>"
_MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _signatures(texts: pa.Array) -> pa.Array:
    sizes, first, second, signatures = [], [], [], []
    for data, offsets in text_slices(texts):
        sets = shingle_sets(data, offsets)
        counts = sets.sizes()
        full = np.flatnonzero(counts)
        starts = sets.offsets[full]
        signature = np.zeros((len(counts), COORDINATES), np.int32)
        names = _set_names(sets)
        if len(full):
            for k, multiplier in enumerate(_MULTIPLIERS):
                signature[full, k] = (np.minimum.reduceat(sets.hashes * multiplier, starts) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        sizes.append(counts)
        first.append(names[0])
        second.append(names[1])
        signatures.append(signature)
    n = len(texts)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * COORDINATES), pa.array(np.concatenate([np.zeros((0, COORDINATES), np.int32), *signatures]).ravel()))
    columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int64()) for x in (sizes, first, second)]
    return pa.StructArray.from_arrays([*columns, lists], ["n_shingles", "set_a", "set_b", "signature"])


def _shingles(texts: pa.Array) -> pa.Array:
    names, hashes, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for data, offsets in text_slices(texts):
        sets = shingle_sets(data, offsets)
        names.append(_set_names(sets)[0])
        hashes.append(sets.hashes.view(np.int64))
        sizes.append(sets.sizes())
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(hashes)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(names)), lists], ["set_a", "shingles"])


def _set_names(sets: ShingleSets) -> np.ndarray:
    """Two 64-bit names of each set, 0 for empty ones; equal sets have equal names."""
    full = np.flatnonzero(sets.sizes())
    names = np.zeros((2, len(sets.offsets) - 1), np.uint64)
    if len(full):
        for row, salt in zip(names, _MULTIPLIERS, strict=False):
            row[full] = np.add.reduceat(mix(sets.hashes ^ salt), sets.offsets[full])
    return names.view(np.int64)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of 0.85 or more.

    documents: doc_id and text, other columns are ignored. Returns for each row doc_id,
    n_shingles (the set's size), component_id (the smallest doc_id that links reach, itself
    included) and kept (whether that is its own). A document without words has an empty set and
    no links. A null doc_id has no component, and kept is true. Rows that share a doc_id count as
    one document with several texts.
    """
    own = documents.select("doc_id", F.arrow_udf(_signatures, _SIGNATURE_TYPE)("text").alias("s"))
    sets = cut_lineage(own.select("doc_id", "s.n_shingles", "s.set_a", "s.set_b", "s.signature"))
    firsts = cut_lineage(
        sets.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    )
    links = _links(documents, firsts)
    linked = firsts.select("set_a", "set_b", "first_id").join(connected_components(links).withColumnRenamed("id", "first_id"), "first_id", "left")
    groups = linked.select("set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    found = sets.drop("signature").join(groups, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of one document from each group, and of every document without a group or doc_id.

    Of rows that repeat both doc_id and text, one stays.
    """
    kept = near_duplicates(documents).where("kept and doc_id is not null").select("doc_id").distinct()
    single = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(documents.where("doc_id is null"))


def _links(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """Links a, b between documents with different sets, enough to connect all that are similar."""
    postings = firsts.select("first_id", F.posexplode("signature").alias("coordinate", "value"))
    lists = postings.groupBy("coordinate", "value").agg(F.count(F.lit(1)).alias("length"), F.min("first_id").alias("family")).where("length > 1")
    shared = postings.join(lists, ["coordinate", "value"]).groupBy("first_id").agg(
        F.sort_array(F.collect_list(F.struct("length", "coordinate", "value", "family"))).alias("postings")
    )
    prefix = F.slice("postings", 1, F.size("postings") - (MATCHES - 1))
    members = shared.where(F.size("postings") >= MATCHES).select("first_id", F.explode(F.array_distinct(prefix["family"])).alias("family"))
    members = cut_lineage(members.join(firsts.select("first_id", "n_shingles"), "first_id"))

    families = members.groupBy("family").agg(F.count(F.lit(1)).alias("size"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")).where("size > 1")
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct("family", F.least(block, other).alias("low"), F.greatest(block, other).alias("high"), block.alias("block")))
    placed = members.join(families, "family").groupBy("first_id").agg(F.flatten(F.collect_list(meetings)).alias("meetings"))
    placed = placed.join(firsts.select("first_id", "set_a", "signature"), "first_id")

    texts = documents.select(F.col("doc_id").alias("first_id"), "text").join(placed, "first_id")
    # Another row may carry the same doc_id, so the set decides which text is meant.
    sized = texts.withColumn("s", F.arrow_udf(_shingles, _SHINGLES_TYPE)("text")).where("s.set_a = set_a").select("first_id", "signature", "meetings", "s.shingles")
    rows = sized.select("first_id", "signature", "shingles", F.explode("meetings").alias("m")).select("first_id", "signature", "shingles", "m.*")
    return rows.groupBy("family", "low", "high").applyInArrow(_confirm, "a bigint, b bigint")


def _confirm(block: pa.Table) -> pa.Table:
    """Links that connect all similar sets of two blocks of a family, or of one with itself."""
    ids = block["first_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    side = block["block"].to_numpy()[order]
    within = block["low"][0] == block["high"][0]
    signatures = block["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)[order]
    lists = block["shingles"].combine_chunks()
    _, names = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    sets = [names[bounds[k] : bounds[k + 1]] for k in order]
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(ids))
    marked = np.zeros(len(names) + 1, bool)
    links = []
    for k in range(len(ids)):
        rest = slice(k + 1, None)
        near = (signatures[rest] == signatures[k]).sum(1) >= MATCHES
        near &= (group[rest] != group[k]) & (100 * np.minimum(sizes[rest], sizes[k]) >= SIMILAR_PERCENT * np.maximum(sizes[rest], sizes[k]))
        if not within:
            near &= side[rest] != side[k]
        if not near.any():
            continue
        marked[sets[k]] = True
        for other in np.flatnonzero(near) + k + 1:
            if group[other] != group[k]:
                both = int(np.count_nonzero(marked[sets[other]]))
                if 100 * both >= SIMILAR_PERCENT * (sizes[k] + sizes[other] - both):
                    links.append((ids[k], ids[other]))
                    group[group == group[other]] = group[k]
        marked[sets[k]] = False
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
