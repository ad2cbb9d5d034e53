"""The filter audit against applying every order of the filters, on rows made up for the test."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from roadsense.llm import filter_audit
from roadsense.llm.filter_audit import RadixTrie

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fails(text, number, firsts):
    words = WORDS.findall(text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": firsts[text] < number,
    }


def plain_audit(rows, labels):
    rows = [(number, text or "", part or "") for number, text, part in rows]
    firsts = {}
    for number, text, _ in rows:
        firsts[text] = min(firsts.get(text, number), number)
    found, removals = {}, {}
    for part in {part for *_, part in rows}:
        own = [(number, fails(text, number, firsts)) for number, text, p in rows if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(n, f) for n, f in left if f[name]]
                left = [(n, f) for n, f in left if not f[name]]
                failing = [f for _, f in own if f[name]]
                good, toxic = (sum(labels.get(n, (0, 0))[k] == 1 for n, _ in gone) for k in (0, 1))
                found[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing), good, toxic]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
    return {(*key, *counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_audit_equals_applying_every_order(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 3_000)
    monkeypatch.setattr(filter_audit, "BEGINNING", 3)
    monkeypatch.setattr(filter_audit, "MOST_RANGES", 7)
    rng = random.Random(6)
    texts = [None, "", " \n", "ÀÉ Ü", "A"]
    for _ in range(40):
        words = [rng.choice("abcdefghij") + str(rng.randint(0, rng.choice([5, 99]))) for _ in range(rng.choice([10, 49, 50, 80]))]
        texts.append(rng.choice(["same beginning ", ""]) + " ".join(words) + rng.choice(["", "", "#", " ÄÄ", "UPPER CASE"]))
    rows = [(number, rng.choice(texts), rng.choice(["web", "books", "", None])) for number in rng.sample(range(1000), 200)]
    labels = {number: (rng.choice([0, 1, None]), rng.choice([0, 1])) for number, *_ in rows[::2]}
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, part string").withColumn("mask", F.lit("x")).repartition(3)
    known = spark.createDataFrame([(n, *x) for n, x in labels.items()], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit(documents, known.union(known))
    assert {tuple(r) for r in found.collect()} == plain_audit(rows, labels)
    assert filter_audit.audit(documents.where("false"), known).count() == 0


def test_copies_among_repeated_and_missing_ids(spark):
    rows = [(3, "x", "p"), (3, "x", "p"), (3, "y", "p"), (4, "x", "p"), (None, "x", "p"), (None, "z", "p"), (None, "z", "p")]
    found = filter_audit.document_masks(spark.createDataFrame(rows, "doc_id bigint, text string, part string"))
    copies = sorted((str(r.doc_id), bool(r.mask & filter_audit.COPY)) for r in found.collect())
    assert copies == [("3", False)] * 3 + [("4", True), ("None", False), ("None", False), ("None", True)]


def test_trie_keeps_the_smallest_number_of_each_text():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(500)] + [b"a" * 100_000, b"a" * 99_999]
    numbers = rng.sample(range(10_000), len(texts))
    trie = RadixTrie()
    ends = [trie.insert(text, number) for text, number in zip(texts, numbers)]
    smallest = {}
    for text, number in zip(texts, numbers):
        smallest[text] = min(number, smallest.get(text, number))
    assert [end.least for end in ends] == [smallest[text] for text in texts]
