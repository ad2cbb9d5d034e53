"""SimHash groups against all pairs, on rows made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from roadsense.llm import simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("seed", range(4))
def test_links_connect_all_near_fingerprints(seed):
    rng = random.Random(seed)
    prints = set()
    for _ in range(40):
        centre, width = rng.getrandbits(64), rng.choice([8, 22, 64])
        for _ in range(rng.randint(1, 12)):
            at = rng.randrange(65 - width)
            for _ in range(rng.randint(0, 3)):
                centre ^= 1 << (at + rng.randrange(width))
            prints.add(centre)
    prints = sorted(prints)
    batch = pa.RecordBatch.from_arrays([pa.array(np.array(prints, np.uint64).view(np.int64))], ["fingerprint"])
    rows = pa.Table.from_batches(simhash._variants(iter([batch]))).sort_by("variant")
    links = pa.Table.from_batches(simhash._meet(iter(rows.to_batches(max_chunksize=97))))
    number = {p: k for k, p in enumerate(prints)}
    pairs = [[number[x % 2**64] for x in pair] for pair in zip(links["a"].to_pylist(), links["b"].to_pylist())]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in pairs)
    group = list(range(len(prints)))
    for a, b in pairs:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    assert group == components(prints)
    assert len(set(group)) < len(group)


def test_documents_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "COUNTED", 100)
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One two", "ÉN én än " * 3]
    for _ in range(15):
        words = [rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(rng.choice([3, 40, 600]))]
        for _ in range(6):
            words[rng.randrange(len(words))] = rng.choice(["new", "words"])
            texts.append(rng.choice(["  ", "\t"]).join(words))
    texts += texts[:20]
    ids = rng.sample(range(10_000), len(texts))
    order = sorted(range(len(texts)), key=lambda k: ids[k])
    prints = [plain_fingerprint(texts[k]) for k in order]
    group = components(prints)
    want = {(ids[k], f"{prints[n]:016x}", ids[order[group[n]]]) for n, k in enumerate(order)}
    documents = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string")
    documents = documents.withColumn("fingerprint", F.lit("x")).withColumn("variant", F.lit(1))
    assert {tuple(r) for r in simhash.near_duplicates(documents).collect()} == want
    odd = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "a b c")], documents.schema[:2])
    assert sorted(str(r[2]) for r in simhash.near_duplicates(odd).collect()) == ["7", "7", "7", "None"]
    assert simhash.near_duplicates(documents.where("false")).count() == 0
