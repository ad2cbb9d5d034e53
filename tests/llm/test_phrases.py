"""Phrases against counting every one of them, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from roadsense.llm import phrases


def plain_collocations(rows, least, kept):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[at : at + k]) for at in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in frequent.items():
            if (p, a) not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:kept], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.fixture
def changed_settings(monkeypatch):
    """Lets the Python workers see settings that a test changes."""
    cloudpickle.register_pickle_by_value(phrases)
    yield monkeypatch
    cloudpickle.unregister_pickle_by_value(phrases)


def test_collocations_equal_counting_all_phrases(spark, changed_settings):
    least, kept = 6, 60
    settings = {"LEAST_COUNT": least, "KEPT_PHRASES": kept, "SPREAD_SHARE": 20, "GROUP_SUFFIXES": 100, "BLOCK_BYTES": 300, "CHUNK_WORDS": 200, "CHUNK_LEAVES": 50, "KEPT_WORDS": 100}
    for name, value in settings.items():
        changed_settings.setattr(phrases, name, value)
    rng = random.Random(9)
    vocabulary = ["the", "The", "of", "é", "ÉN", "a", "in", "x'y", "new", "york", "(city)", *(f"rare{k}" for k in range(200))]
    rows = [(None, "en"), ("", "en"), (" \t\n", None), ("alone", "de"), ("a b " * 3000, "fr")]
    for _ in range(300):
        words = []
        for _ in range(rng.randint(1, 30)):
            words += rng.choice([[rng.choice(vocabulary[:11])], [rng.choice(vocabulary)], ["new", "york", "city"], ["as", "far", "as", "i", "can", "see"]])
        rows.append(("".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "!?"]) for w in words), rng.choice(["en", "en", "de", None])))
    documents = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("x")).withColumn("words", F.lit(1)).repartition(3)
    found = {tuple(r) for r in phrases.collocations(documents).collect()}
    want = plain_collocations(rows, least, kept)
    assert found == want
    assert len({r[0] for r in want}) >= 3 and any(r[3] > 1000 for r in want)
    assert phrases.collocations(documents.where("false")).count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_passed_on(spark, changed_settings):
    passed_on, plain = spark.sparkContext.accumulator(0), phrases._different_leaves

    def counted(chunks):
        for leaves, counts in plain(chunks):
            passed_on.add(len(counts))
            yield leaves, counts

    changed_settings.setattr(phrases, "LEAST_COUNT", 15)
    changed_settings.setattr(phrases, "_different_leaves", counted)
    rng = random.Random(4)
    # Each of 100 pairs occurs about 30 times, each of 1,000 triples about 3 times.
    text = " ".join(rng.choice("abcdefghij") for _ in range(3000))
    documents = spark.createDataFrame([(text, "en"), ("x y z " * 20, "en")], "text string, lang string")
    words = documents.select(F.explode(F.split(F.trim("text"), " ")).alias("word"), "lang").groupBy("lang", "word").agg(F.count("*").alias("n"))
    words = words.mapInArrow(phrases._with_codes, "lang string, word string, n bigint, code bigint")
    found = phrases.frequent_phrases(documents, words).groupBy(F.size("words")).count().collect()
    pairs = Counter(zip(text.split(), text.split()[1:]))
    assert dict(map(tuple, found)) == {2: 3 + sum(n >= 15 for n in pairs.values()), 3: 3, 4: 3, 5: 3}
    # x y z x y, y z x y z, z x y z x and z x y z at the end of the text
    assert passed_on.value == 4


def test_frequent_phrases_of_three_words_pass_no_suffix_on(spark, changed_settings):
    passed_on, plain = spark.sparkContext.accumulator(0), phrases._different_leaves

    def counted(chunks):
        for leaves, counts in plain(chunks):
            passed_on.add(len(counts))
            yield leaves, counts

    changed_settings.setattr(phrases, "LEAST_COUNT", 15)
    changed_settings.setattr(phrases, "_different_leaves", counted)
    # new york city is frequent, but no word is often before or after it.
    text = " ".join(f"new york city w{k % 10} v{k % 9}" for k in range(90))
    documents = spark.createDataFrame([(text, "en")], "text string, lang string")
    found = {r.phrase: r.a for r in phrases.collocations(documents).collect()}
    assert found == {"new york city": 90}
    assert passed_on.value == 0


def test_suffixes_that_chunks_share_are_passed_on_once(monkeypatch):
    def chunk(*codes):
        return phrases._leaves(np.array(codes, np.uint64), np.arange(len(codes)) % 3 > 0)

    first, second, nothing = chunk(1, 2, 3, 1, 2, 3), chunk(1, 2, 3, 7, 8, 9), chunk(5)
    ((leaves, counts),) = phrases._different_leaves(iter([nothing, first, second]))
    assert {tuple(map(int, words)): int(n) for words, n in zip(leaves.T, counts)} == {(1, 2, 3, 0, 0): 3, (2, 3, 0, 0, 0): 3, (7, 8, 9, 0, 0): 1, (8, 9, 0, 0, 0): 1}
    monkeypatch.setattr(phrases, "KEPT_LEAVES", 2)
    assert [int(counts.sum()) for _, counts in phrases._different_leaves(iter([first, second, nothing]))] == [4, 4, 0]
