"""Phrases whose words stand together far more often than chance would have it.

Phrases of two and three frequent words are counted first, each as itself. Longer phrases are counted in
suffix subtrees. Every word starts a suffix, cut off after five words and where its piece of text ends.
Suffixes are grouped by their first three words, so that each group's subtree fits a budget and is built
on its own; a phrase occurs as often as the leaves below it say in total. A beginning that holds more than
a ten-thousandth of all words is spread over all groups, and its counts are added up afterwards.

A phrase of four words is at most as frequent as the three that it begins or ends with, so suffixes also
end where three words are rare together. What is frequent is told to all tasks in a bitmap of fixed size; a
rare one that shares a frequent one's bit is merely counted in vain. Every task also holds the frequent
words, eight bytes each, and counts with their places in that list.

Inside the counts a word is a 64-bit hash of itself and its language. Two frequent words with one
hash would be taken for each other; among a hundred million words that has a chance of 1 in 3,000.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsense.llm.bitmaps import bitmap, set_in
from roadsense.llm.shingles import mix
from roadsense.session import cut_lineage

LONGEST = 5
LEAST_COUNT = 100
KEPT_PHRASES = 2_000
UNKNOWN_LANGUAGE = "und"
#: Suffixes in one group, and the share of all words from which a beginning is spread over all groups.
GROUP_SUFFIXES = 100_000
SPREAD_SHARE = 10_000
#: Parts over which a pair of two very frequent words is spread, by the word after it.
NEXT_PARTS = 64
#: Bytes hashed, words cut into suffixes, leaves added up, and different words and leaves remembered at a time.
BLOCK_BYTES, CHUNK_WORDS, CHUNK_LEAVES, KEPT_WORDS, KEPT_LEAVES = 1 << 20, 1 << 20, 1 << 19, 500_000, 1_000_000
#: Parts over which a frequent word's count is spread where many phrases ask for it, and a language's phrases when they are ranked.
SALTS = 32

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_GAPS = b" \t" + _BREAKS
_GAP = re.compile(b"[" + re.escape(_GAPS) + b"]")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_TO_WORDS = bytes(32 if b in _GAPS else _LOWER[b] for b in range(256))
_IS_GAP, _IS_BREAK = (np.isin(np.arange(256), list(signs)) for signs in (_GAPS, _BREAKS))
_LETTERS = np.where(_IS_GAP, 0, np.frombuffer(_LOWER, np.uint8).astype(np.uint64) + 1).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]


def _by_language(batch: pa.RecordBatch, column: str) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """For each language its rows and their texts."""
    rows = defaultdict(list)
    for k, lang in enumerate(batch["lang"].to_pylist()):
        rows[UNKNOWN_LANGUAGE if lang is None else lang].append(k)
    texts = batch[column].cast(pa.large_binary())
    for lang, places in rows.items():
        yield lang, np.array(places), [texts[k].as_py() or b"" for k in places]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            columns = [pa.array([lang] * len(words)), pa.array([w.decode() for w in words], pa.string()), pa.array(list(words.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])
        counts.clear()

    for batch in batches:
        for lang, _, texts in _by_language(batch, "text"):
            for text in texts:
                counts[lang].update(text.translate(_TO_WORDS).split(b" "))
            del counts[lang][b""]
        if sum(map(len, counts.values())) > KEPT_WORDS:
            yield from rows()
    yield from rows()


class _Powers:
    """Powers of the hash's base and of its inverse, for as many bytes as were asked for so far."""

    def __init__(self):
        self._kept = np.ones((2, 1), np.uint64)

    def first(self, count: int) -> np.ndarray:
        if self._kept.shape[1] < count:
            self._kept = np.ones((2, count), np.uint64)
            self._kept[:, 1:] = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
            np.multiply.accumulate(self._kept, axis=1, out=self._kept)
        return self._kept[:, :count]


def _codes(data: bytes, lang: str, powers: _Powers) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes of a text's words, block by block, and whether each is the first of its piece."""
    seed = np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()))
    at, broken = 0, True
    while at < len(data):
        gap = _GAP.search(data, at + BLOCK_BYTES)
        end = gap.end() if gap else len(data)
        signs = np.frombuffer(data, np.uint8, end - at, at)
        at = end
        gaps, breaks = _IS_GAP[signs], np.cumsum(_IS_BREAK[signs])
        starts = np.flatnonzero(~gaps & np.append(True, gaps[:-1]))
        if not len(starts):
            broken = broken or bool(breaks[-1])
            continue
        up, down = powers.first(len(signs))
        codes = mix(np.add.reduceat(_LETTERS[signs] * up, starts) * down[starts] + seed)
        first = np.append(broken or breaks[starts[0]] > 0, np.diff(breaks[starts]) > 0)
        broken = bool(breaks[-1] > breaks[starts[-1]])
        yield codes, first


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and first marks of about CHUNK_WORDS words at a time; no piece goes on from text to text."""
    powers, waiting, size = _Powers(), [], 0
    for batch in batches:
        for lang, _, texts in _by_language(batch, "text"):
            for block in _codes(b"\n".join(texts), lang, powers):
                waiting.append(block)
                size += len(block[0])
            if size >= CHUNK_WORDS:
                yield tuple(map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting)))


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the code of each word."""
    powers = _Powers()
    for batch in batches:
        codes = np.zeros(batch.num_rows, np.uint64)
        for lang, rows, words in _by_language(batch, "word"):
            codes[rows] = np.concatenate([c for c, _ in _codes(b"\n".join(words), lang, powers)])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], [*batch.schema.names, "code"])


def _numbers(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each word in words, codes in order after a 0; it is 0 for a word that is not there."""
    places = np.searchsorted(words, codes, "right") - 1
    return np.where(words[places] == codes, places, 0).astype(np.uint64)


def _neighbours(numbers: np.ndarray, first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of frequent words that follow another in their piece, both as one number, and the word after them (0: none or a rare one)."""
    after = np.append(np.where(first[1:], 0, numbers[1:]), np.uint64(0))
    places = 1 + np.flatnonzero((numbers[:-1] > 0) & (after[:-1] > 0))
    return places, numbers[places - 1] * np.uint64(len(words)) + numbers[places], after[places]


def _triples(pairs: np.ndarray, thirds: np.ndarray) -> np.ndarray:
    """A hash of two words and the one after them."""
    return mix(mix(pairs) + thirds)


def _beginnings(leaves: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hash of the first three words of each leaf."""
    return _triples(leaves[0] * np.uint64(len(words)) + leaves[1], leaves[2])


def _leaves(codes: np.ndarray, goes_on: np.ndarray, least: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different suffixes of least words or more: their hashes in order, their words filled up with 0, and how often each occurs.

    goes_on tells of each word whether a suffix may go on with it as its least-th word or a later one.
    """
    starts = np.flatnonzero(goes_on[least - 1 :])
    leaves = np.zeros((LONGEST, len(starts)), np.uint64)
    leaves[0] = names = codes[starts]
    within = np.ones(len(starts), bool)
    for k in range(1, LONGEST):
        at = np.minimum(starts + k, len(codes) - 1)
        if k >= least - 1:
            within = within & (starts + k < len(codes)) & goes_on[at]
        leaves[k] = np.where(within, codes[at], 0)
        names = mix(names * np.uint64(_BASE) + leaves[k])
    names, chosen, counts = np.unique(names, return_index=True, return_counts=True)
    return names, leaves[:, chosen], counts


def _different_leaves(chunks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves and counts, those that several chunks share added up; about KEPT_LEAVES are held for that."""
    names, leaves, counts = np.zeros(0, np.uint64), np.zeros((LONGEST, 0), np.uint64), np.zeros(0, np.int64)
    for more_names, more_leaves, more_counts in chunks:
        names, counts = np.append(names, more_names), np.append(counts, more_counts)
        order = np.argsort(names, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(names[order]) != 0)[: len(order)])
        chosen = order[starts]
        names, leaves, counts = names[chosen], np.append(leaves, more_leaves, axis=1)[:, chosen], np.add.reduceat(counts[order], starts)
        if len(names) >= KEPT_LEAVES:
            yield leaves, counts
            names, leaves, counts = names[:0], leaves[:, :0], counts[:0]
    yield leaves, counts


def _read_subtrees(batches: Iterator[pa.RecordBatch], spread: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases of four words or more and their counts from leaves in order; a phrase that may go on elsewhere comes with a partial count."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(np.stack([batch[name].to_numpy() for name in (*_WORDS, "n")]))
        size += batch.num_rows
        if size >= CHUNK_LEAVES:
            yield from _phrases(np.concatenate(waiting, axis=1), spread, codes)
            waiting, size = [], 0
    if waiting:
        yield from _phrases(np.concatenate(waiting, axis=1), spread, codes)


def _phrases(leaves: np.ndarray, spread: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    words, counts = leaves[:LONGEST], leaves[LONGEST]
    if not len(counts):
        return
    partial = np.isin(_beginnings(words.view(np.uint64), codes), spread)
    fresh = np.append(True, (words[:3, 1:] != words[:3, :-1]).any(axis=0))
    for k in range(3, LONGEST):
        fresh = fresh | np.append(True, words[k, 1:] != words[k, :-1])
        starts = np.flatnonzero(fresh)
        totals = np.add.reduceat(counts, starts)
        unsure = partial[starts]
        unsure[[0, -1]] = True
        told = starts[(words[k, starts] != 0) & (unsure | (totals >= LEAST_COUNT))]
        totals = totals[np.searchsorted(starts, told)]
        phrases = pa.ListArray.from_arrays(pa.array(np.arange(len(told) + 1, dtype=np.int32) * (k + 1)), pa.array(codes[words[: k + 1, told].T.ravel()].view(np.int64)))
        yield pa.RecordBatch.from_arrays([phrases, pa.array(totals)], ["words", "n"])


def frequent_phrases(documents: DataFrame, words: DataFrame) -> DataFrame:
    """words (codes) and n of every phrase of 2 to LONGEST words that occurs LEAST_COUNT times or more.

    documents: text and lang. words: code and n of the words that occur so often.
    """
    # At most SPREAD_SHARE beginnings can hold so large a share each.
    large = max(LEAST_COUNT, (words.agg(F.sum("n")).first()[0] or 0) // SPREAD_SHARE)

    def in_order(words: DataFrame) -> np.ndarray:
        return np.unique(words.select("code").toArrow()["code"].to_numpy().view(np.uint64))

    codes = np.append(np.uint64(0), in_order(words))
    common = np.isin(codes, in_order(words.where(F.col("n") > large)))

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, first in _chunks(batches):
            _, pairs, thirds = _neighbours(_numbers(found, codes), first, codes)
            _, chosen, counts = np.unique(_triples(pairs, thirds), return_index=True, return_counts=True)
            pairs, thirds = pairs[chosen], thirds[chosen]
            one, two = np.divmod(pairs, np.uint64(len(codes)))
            parts = np.where(common[one] & common[two], 1 + thirds % np.uint64(NEXT_PARTS), 0)
            columns = [pairs.view(np.int64), parts.astype(np.int8), thirds.astype(np.int32), counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pair", "part", "third", "n"])

    # Dealt out by pair and part, the rows need no second shuffle to add up a pair that is in one part.
    total, often = F.sum("n").alias("n"), F.col("n") >= LEAST_COUNT
    counted = documents.mapInArrow(count_triples, "pair bigint, part tinyint, third int, n bigint").repartition("pair", "part").groupBy("pair", "part", "third").agg(total)
    # Each row counts for its pair, where third is 0, and a frequent one for itself as well.
    thirds = F.explode(F.when(often & (F.col("third") > 0), F.array(F.lit(0), "third")).otherwise(F.array(F.lit(0)))).alias("third")
    counted = counted.select("pair", "part", thirds, "n").groupBy("pair", "part", "third").agg(total).where(often | (F.col("part") > 0))
    short = cut_lineage(counted.groupBy("pair", "third").agg(total).where(often))
    triples = short.where("third > 0")

    def hash_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, third = (batch[name].to_numpy().astype(np.uint64) for name in ("pair", "third"))
            yield pa.RecordBatch.from_arrays([pa.array(_triples(pair, third).view(np.int64))], ["triple"])

    together = bitmap(triples.select("pair", "third").mapInArrow(hash_triples, "triple bigint"), "triple")
    spread = triples.where(F.col("n") > large).select("pair", "third").mapInArrow(hash_triples, "triple bigint")
    spread = np.array([r[0] for r in spread.collect()], np.int64).view(np.uint64)
    groups = np.uint64(1 + (triples.agg(F.sum("n")).first()[0] or 0) // GROUP_SUFFIXES)

    def suffixes_of(found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        numbers = _numbers(found, codes)
        places, pairs, thirds = _neighbours(numbers, first, codes)
        ends = np.zeros(len(numbers) + 1, bool)
        ends[places + 1] = (thirds > 0) & set_in(together, _triples(pairs, thirds))
        # A fourth word has to end three frequent words, as the third does.
        return _leaves(numbers, ends[:-1] & np.append(False, ends[:-2]), least=4)

    def cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves, counts in _different_leaves(suffixes_of(*chunk) for chunk in _chunks(batches)):
            triples = _beginnings(leaves, codes)
            rest = np.where(np.isin(triples, spread), mix(leaves[3] * np.uint64(len(codes)) + leaves[4]), 0)
            columns = [(mix(triples + rest) % groups).astype(np.int32), *leaves.view(np.int64), counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group", *_WORDS, "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.stack([*np.divmod(batch["pair"].to_numpy(), len(codes)), batch["third"].to_numpy()], axis=1)
            ends = np.cumsum(np.append(0, (numbers > 0).sum(axis=1)), dtype=np.int32)
            spelled = pa.ListArray.from_arrays(pa.array(ends), pa.array(codes[numbers[numbers > 0]].view(np.int64)))
            yield pa.RecordBatch.from_arrays([spelled, batch["n"]], ["words", "n"])

    leaves = documents.mapInArrow(cut_suffixes, f"group int, {', '.join(f'{w} bigint' for w in _WORDS)}, n bigint")
    ordered = leaves.repartition("group").sortWithinPartitions("group", *_WORDS)
    counts = ordered.mapInArrow(lambda batches: _read_subtrees(batches, spread, codes), "words array<bigint>, n bigint")
    phrases = counts.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    return short.select("pair", "third", "n").mapInArrow(spell, "words array<bigint>, n bigint").unionByName(phrases)


def collocations(documents: DataFrame) -> DataFrame:
    """Each language's phrases that stand out most, at most KEPT_PHRASES.

    documents: text and lang; a null lang counts as ``und`` and a null text as empty. Texts are
    lower-cased in A-Z, cut into pieces at sentence marks and line ends, and those into words at
    blanks and tabs.

    A phrase of a occurrences is cut in two where that tells least for it: l and r are the occurrences
    of both parts, n all words of the language, and score is the whole part of 1000 a n / (l r). A
    phrase that only ever occurs inside one longer phrase is left out. Returns lang, rank (from 1, by
    score, a and phrase), phrase, a, l, r, n and score.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # All rare words of a language become one row without a word.
    counted = counted.select("lang", F.when(F.col("n") >= LEAST_COUNT, F.col("word")).alias("word"), "n").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = cut_lineage(counted)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = cut_lineage(counted.where("word is not null").mapInArrow(_with_codes, "lang string, word string, n bigint, code bigint"))
    phrases = cut_lineage(frequent_phrases(texts, words))

    # A longer phrase occurs at most as often as what it holds, so one word more tells whether any longer one does as often.
    longer = phrases.where(F.size("words") > 2).select(F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "n")
    kept = phrases.join(longer.distinct(), ["words", "n"], "left_anti").withColumnRenamed("n", "a")
    top = _ranked(_scored(kept, phrases, words, totals))
    spelled = top.select("words", F.posexplode("words").alias("at", "code")).join(words.select("code", "word"), "code")
    spelled = spelled.groupBy("words").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = top.join(spelled, "words").withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= KEPT_PHRASES)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _scored(kept: DataFrame, phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Add lang, n, and l, r and score of the cut with the lowest score."""
    # Many phrases hold the same frequent word, so its count is there once for each salt.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    single = words.select(F.array("code").alias("part"), F.col("n").alias("count"), "lang", salts)
    counts = single.unionByName(phrases.select(F.col("words").alias("part"), F.col("n").alias("count"), F.lit(None).cast("string").alias("lang"), F.lit(0).alias("salt")))
    cuts = kept.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))

    def counted(rows: DataFrame, part: str, name: str, *more) -> DataFrame:
        rows = rows.withColumn("part", F.expr(part))
        rows = rows.withColumn("salt", F.when(F.size("part") == 1, F.pmod(F.hash("words"), F.lit(SALTS))).otherwise(0))
        return rows.join(counts.select("part", "salt", F.col("count").alias(name), *more), ["part", "salt"]).drop("part", "salt")

    both = counted(counted(cuts, "slice(words, 1, k)", "l", "lang"), "slice(words, k + 1, size(words) - k)", "r")
    whole = both.groupBy("words", "a").agg(F.max("lang").alias("lang"), F.collect_list(F.struct("k", "l", "r")).alias("cuts")).join(totals, "lang")
    # Products may pass 64 bits; 38 digits hold them.
    score = "cast(1000 * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0)) as decimal(38, 0)) div (cast(c.l as decimal(16, 0)) * cast(c.r as decimal(16, 0)))"
    best = F.expr(f"array_min(transform(cuts, c -> struct({score} as score, c.k as k, c.l as l, c.r as r)))")
    return whole.withColumn("best", best).select("words", "lang", "a", "n", "best.l", "best.r", "best.score")


def _ranked(scored: DataFrame) -> DataFrame:
    """The rows of each language that can be among its KEPT_PHRASES best; no task ranks all of them."""
    best = [F.desc("score"), F.desc("a")]
    salted = scored.withColumn("salt", F.pmod(F.hash("words"), F.lit(SALTS)))
    first = salted.withColumn("place", F.rank().over(Window.partitionBy("lang", "salt").orderBy(*best))).where(F.col("place") <= KEPT_PHRASES)
    return first.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= KEPT_PHRASES).drop("salt", "place")
