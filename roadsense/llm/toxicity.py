"""Toxicity scores of texts whose insults may be disguised.

Writers hide a word by leetspeak (``1d10t``), spacing (``i d i o t``, ``id iot``, one letter per
line), marks inside it (``i.d.i.o.t``), repetition (``idiiiot``) or by running it into others
(``youid1ot``). A text is taken as the output of a noisy channel: every sign may stand for itself,
for the letters it resembles, for a repeated letter or for nothing, and words may end anywhere. A
Viterbi search picks the likeliest words of this lattice under a character model of the whole corpus
and the corpus's frequent words. A lexicon of words and word beginnings learnt from all labels
scores what was restored.

Only entries of the lexicon change a score. An automaton over the text's letter classes finds every
place where some path of the lattice spells such an entry, whatever stands between its letters, and
the search runs there; everywhere else its outcome could not matter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from unicodedata import category

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.bitmaps import bitmap, may_hold
from roadsense.llm.shingles import text_slices
from roadsense.session import cut_lineage

#: Entries kept in the lexicon, strongest first.
LEXICON_ENTRIES = 20_000
#: Lengths of the word beginnings that the lexicon may hold.
BEGINNINGS = range(4, 8)
#: A lexicon entry stands in so many different toxic texts, is so many times more frequent there than in
#: clean ones, and would be found there by chance with a log probability below this.
LEAST_TEXTS = 3
LEAST_RATIO = 15.0
LEAST_SURPRISE = 12.0
#: Frequent words that help to place word breaks.
KNOWN_WORDS = 20_000
KEPT_READINGS = 300_000
#: Different words and entries that a task remembers at a time.
KEPT_ENTRIES = 500_000
#: Evidence above this counts as this much; for the regression, texts count together whose evidence agrees to so many decimals.
MOST_EVIDENCE, EVIDENCE_DECIMALS = 100.0, 2
#: Bytes that are read along on either side of a place, up to white space, and as many of its own run.
CONTEXT = 24
#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_CODES = np.zeros(256, np.int32)
_CODES[[*range(97, 123)]] = _CODES[[*range(65, 91)]] = np.arange(1, 27)
#: Costs in nats of a sign that stands for a letter, of a repeated letter, and of white space, a mark or a lookalike inside a word; white space next to a single sign costs less.
_DISGUISE, _REPEAT, _GAP, _APART, _MARK, _LOST = 1.0, 1.5, 6.0, 2.0, 2.0, 9.0
#: Costs of a word that is not among the frequent ones, also for each white space inside it, and of a word break where no white space stands.
_UNKNOWN, _BREAK = 6.0, 6.0
#: A path so far behind the best one is given up.
_HOPELESS = 25.0
#: Letters kept of a word that is not among the frequent ones.
_SPELLED = 8
_BEFORE = re.compile(rb"(?s)(?:(?<!\S).{0,%d}\s)?\S{0,%d}\Z" % (CONTEXT, CONTEXT))
_AFTER = re.compile(rb"(?s)\S{0,%d}(?:\s.{0,%d}(?!\S))?" % (CONTEXT, CONTEXT))


def _letter_classes() -> np.ndarray:
    """For each byte of lower-case UTF-8 the letter it may stand for, i for l as well; 0 stands for nothing, 1 for other letters."""
    classes = np.zeros(256, np.uint8)
    classes[128:] = 1
    for letter in _LETTERS:
        classes[ord(letter)] = ord(letter)
    for sign, letters in LOOKALIKES.items():
        classes[ord(sign)] = ord(letters[0])
    classes[ord("l")] = ord("i")
    return classes


_CLASSES = _letter_classes()


def skeleton(text: bytes) -> tuple[str, np.ndarray]:
    """The letter classes of a lower-case text without repeats and without signs that stand for nothing, and their places."""
    classes = _CLASSES[np.frombuffer(text, np.uint8)]
    places = np.flatnonzero(classes)
    classes = classes[places]
    new = np.ones(len(classes), bool)
    new[1:] = classes[1:] != classes[:-1]
    return classes[new].tobytes().decode("latin-1"), places[new]


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(27**3, np.int64)
    for batch in batches:
        for data, _ in text_slices(batch["text"]):
            codes = _CODES[data]
            if len(codes) > 2:
                counts += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["letters", "count"])


def letter_model(documents: DataFrame) -> np.ndarray:
    """Log probability of each letter after two others, from every text; 0 stands for any other sign."""
    rows = documents.select("text").mapInArrow(_count_letters, "letters bigint, count bigint").groupBy("letters").agg(F.sum("count")).collect()
    counts = np.full(27**3, 0.1)
    for letters, count in rows:
        counts[letters] += count
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(2, keepdims=True))


@dataclass
class ToxicityModel:
    """letters: the character model; words: log shares of frequent words; lexicon: log odds of telling words and of beginnings (marked ^)."""

    letters: np.ndarray
    words: dict[str, float] = field(default_factory=dict)
    lexicon: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    shift: float = -4.0


def _keep(paths: dict, state: str | int, path: tuple) -> None:
    if state not in paths or path[0] > paths[state][0]:
        paths[state] = path


class Reader:
    """Restores words, and adds up what the lexicon says of them."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._logs = model.letters.ravel().tolist()
        self._signs: dict[str, tuple] = {}
        self._beginnings = {word[:n] for word in model.words for n in range(1, len(word) + 1)}
        self._kept: dict[str, float] = {}
        self._places = ahocorasick.Automaton()
        for entry in model.lexicon:
            classes, _ = skeleton(entry.removeprefix("^").encode())
            self._places.add_word(classes, len(classes))
        self._places.make_automaton()

    def words(self, text: str) -> list[str]:
        """The likeliest words behind a text in lower case.

        A path spells either a frequent word, and is then known by its letters so far, or any other
        word, and is then known by its last two letters. Between words it is known by the empty text.
        Words are linked backwards, those that are not frequent by their first letters.
        """
        logs, beginnings = self._logs, self._beginnings
        frequent: dict[str, tuple] = {"": (0.0, None)}
        other: dict[int, tuple] = {}
        text = " ".join(text.split())
        for at, sign in enumerate(text):
            ended = self._ended(frequent, other, 0.0 if sign == " " else _BREAK)
            if sign == " ":
                gap = _APART if " " in (text[max(0, at - 2)], text[at + 2 : at + 3] or " ") or at == 1 else _GAP
                frequent = {state: (score - gap if state else score, link) for state, (score, link) in frequent.items()}
                other = {state: (score - gap - _UNKNOWN, letters, link) for state, (score, letters, link) in other.items()}
            if ended and ("" not in frequent or ended[0] > frequent[""][0]):
                frequent[""] = ended
            if sign == " ":
                continue
            options, nothing = self._signs.get(sign) or self._meaning(sign)
            least = -math.inf
            if len(frequent) + len(other) > 8:
                least = max(path[0] for paths in (frequent, other) for path in paths.values()) - _HOPELESS
            before, frequent = frequent, {}
            others, other = other, {}
            for state, (score, link) in before.items():
                if score < least:
                    continue
                for code, letter, cost in options:
                    if state + letter in beginnings:
                        _keep(frequent, state + letter, (score - cost, link))
                    if not state:
                        _keep(other, code, (score + logs[code] - cost, letter, link))
                    elif letter == state[-1]:
                        _keep(frequent, state, (score - _REPEAT - cost, link))
                if nothing is not None:
                    _keep(frequent, state, (score - (nothing if state else _DISGUISE), link))
            for state, (score, letters, link) in others.items():
                if score < least:
                    continue
                last = state % 27
                for code, letter, cost in options:
                    _keep(other, last * 27 + code, (score + logs[state * 27 + code] - cost, (letters + letter)[:_SPELLED], link))
                    if code == last > 0:
                        _keep(other, state, (score - _REPEAT - cost, letters, link))
                if nothing is not None:
                    _keep(other, state, (score - nothing, letters, link))
        ended, found = self._ended(frequent, other, 0.0), []
        if "" in frequent and (not ended or frequent[""][0] >= ended[0]):
            ended = frequent[""]
        link = ended[1] if ended else None
        while link:
            word, link = link
            found.append(word)
        return found[::-1]

    def _meaning(self, sign: str) -> tuple[list[tuple[int, str, float]], float | None]:
        """The letters a sign may stand for with their costs, and the cost of its standing for nothing."""
        if sign.isalpha():
            meaning = [(_LETTERS.find(sign) + 1, sign, 0.0)], None
        else:
            options = [(_LETTERS.find(x) + 1, x, _DISGUISE) for x in LOOKALIKES.get(sign, "")]
            meaning = options, _LOST if options else _MARK
        self._signs[sign] = meaning
        return meaning

    def _ended(self, frequent: dict, other: dict, cost: float) -> tuple | None:
        """The best path whose word ends here."""
        words, logs, best, found = self._model.words, self._logs, -math.inf, None
        for state, (score, link) in frequent.items():
            if state in words and score + words[state] > best:
                best, found = score + words[state], (state, link)
        for state, (score, letters, link) in other.items():
            total = score + logs[state * 27] - _UNKNOWN
            if total > best:
                best, found = total, (letters, link)
        return found and (best - cost, found)

    def places(self, text: str) -> Iterator[str]:
        """The parts of a text in which some path spells an entry of the lexicon, with what stands next to it."""
        if not self._model.lexicon:
            return
        data = text.lower().encode()
        classes, at = skeleton(data)
        start = end = 0
        for first, last in sorted((last - length + 1, last) for last, length in self._places.iter(classes)):
            first, last = int(at[first]), int(at[last]) + 1
            first = _BEFORE.search(data, max(0, first - 2 * CONTEXT - 1), first).start()
            last = _AFTER.match(data, last).end()
            if first >= end > 0:
                yield data[start:end].decode(errors="ignore")
            if first >= end:
                start = first
            end = max(end, last)
        if end:
            yield data[start:end].decode(errors="ignore")

    def evidence(self, text: str) -> float:
        """Log odds of the restored words that the lexicon holds, added up."""
        kept, total = self._kept, 0.0
        for place in self.places(text):
            value = kept.get(place)
            if value is None:
                value = sum(map(self._odds, self.words(place)))
                if len(place) < 100:
                    if len(kept) >= KEPT_READINGS:
                        kept.clear()
                    kept[place] = value
            total += value
        return total

    def _odds(self, word: str) -> float:
        return max(self._model.lexicon.get(entry, 0.0) for entry in _entries(word))


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    The character model counts every text, the lexicon and the regression every labelled one, equal
    texts once. Without toxic ones among them the lexicon is empty and scores are low.
    """
    known = _known_texts(documents, labels)
    labelled = _labelled(documents, known)
    model = _learn_lexicon(documents, labelled, known)
    if model.lexicon:
        _calibrate(model, _readings(model, labelled), known)
    return model


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score of every document, by what ``learn_toxicity`` learns; each text is searched only once."""
    known = _known_texts(documents, labels)
    model = _learn_lexicon(documents, _labelled(documents, known), known)
    readings = cut_lineage(_readings(model, documents))
    if model.lexicon:
        _calibrate(model, readings, known)
    return readings.select("doc_id", _chance(model, F.col("evidence")).alias("score"))


def _known_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """id (a hash) and toxic of every different text with a label; one toxic label is enough."""
    texts = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("id"))
    known = texts.join(labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    return cut_lineage(known.groupBy("id").agg(F.max("toxic").alias("toxic")))


def _labelled(documents: DataFrame, known: DataFrame) -> DataFrame:
    """The documents with known texts and perhaps a few others, found without moving any text."""
    return documents.where("text is not null").select("doc_id", "text").where(may_hold(bitmap(known, "id"), F.xxhash64("text")))


def _learn_lexicon(documents: DataFrame, labelled: DataFrame, known: DataFrame) -> ToxicityModel:
    """The character model, the frequent words and the lexicon."""
    model = ToxicityModel(letter_model(documents))
    words = labelled.select(F.xxhash64("text").alias("id"), "text").mapInArrow(_standing_words, "id bigint, words string")
    texts = cut_lineage(words.join(known, "id").distinct())
    sizes = dict(texts.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return model
    counts = texts.select("toxic", "words").mapInArrow(_count_entries, "entry string, n bigint, bad bigint")
    counts = cut_lineage(counts.groupBy("entry").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).where(F.col("n") >= LEAST_TEXTS))
    frequent = counts.where(~F.col("entry").startswith("^")).orderBy(F.desc("n"), "entry").limit(KNOWN_WORDS).collect()
    shares = math.log(max(1, sum(r["n"] for r in frequent)))
    model.words = {r["entry"]: math.log(r["n"]) - shares for r in frequent}

    ratio = (F.col("bad") / toxic) / ((F.col("n") - F.col("bad") + 0.5) / (clean + 1))
    surprise = F.col("bad") * F.log(F.col("bad") / F.col("n") * ((toxic + clean) / toxic))
    telling = counts.where((F.length("entry") > 2) & (F.col("bad") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO) & (surprise >= LEAST_SURPRISE))
    telling = telling.select("entry", "bad", F.log(ratio).alias("odds")).orderBy(F.desc("odds"), "entry").limit(LEXICON_ENTRIES).collect()
    # Entries of more texts come first, then shorter ones.
    telling.sort(key=lambda r: (-r["bad"], len(r["entry"]), r["entry"]))
    needed = needed_entries(texts.where("toxic = 1").select("words"), [r["entry"] for r in telling])
    model.lexicon = {r["entry"]: r["odds"] for r in telling if r["entry"] in needed}
    for entry in model.lexicon:
        if not entry.startswith("^"):
            model.words.setdefault(entry, math.log(LEAST_TEXTS) - shares)
    return model


def _standing_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put in place of each text its different words that stand by themselves, with or without marks around them."""
    known: dict[bytes, str] = {}
    seen: set[int] = set()
    for batch in batches:
        found = {}
        for text_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            if text_id in seen:
                continue
            seen.add(text_id)
            words = {}
            for token in dict.fromkeys(text.as_py().lower().encode().split()):
                word = known.get(token)
                if word is None:
                    word = _without_marks(token.decode())
                    if len(token) < 100:
                        known[token] = word
                words[word] = None
            words.pop("", None)
            found[text_id] = " ".join(words)
            for kept in (known, seen):
                if len(kept) > KEPT_ENTRIES:
                    kept.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.string())], ["id", "words"])


def _without_marks(token: str) -> str:
    """The letters between the marks around a word; empty if anything else is there."""
    first, last = 0, len(token)
    while first < last and category(token[first])[0] == "P":
        first += 1
    while first < last and category(token[last - 1])[0] == "P":
        last -= 1
    return token[first:last] if token[first:last].isalpha() else ""


def _entries(word: str) -> tuple[str, ...]:
    """What the lexicon may hold of a word: itself and its beginnings."""
    return word, *(f"^{word[:n]}" for n in BEGINNINGS if n < len(word))


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and in how many toxic ones, each word and each beginning stands."""
    entries: dict[str, tuple[str, ...]] = {}
    counts = Counter(), Counter()

    def rows() -> Iterator[pa.RecordBatch]:
        names = list(counts[0] | counts[1])
        clean, bad = (np.array([count[name] for name in names], np.int64) for count in counts)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(clean + bad), pa.array(bad)], ["entry", "n", "bad"])
        for kept in (*counts, entries):
            kept.clear()

    for batch in batches:
        for toxic, words in zip(batch["toxic"].to_pylist(), batch["words"].to_pylist()):
            words = words.split()
            for word in words:
                if word not in entries:
                    entries[word] = _entries(word)
            counts[toxic].update(set().union(*[entries[word] for word in words]))
            if max(map(len, (*counts, entries))) > KEPT_ENTRIES:
                yield from rows()
    yield from rows()


def needed_entries(toxic: DataFrame, entries: list[str]) -> set[str]:
    """The entries that toxic texts need for two telling words each, from the words of each text.

    Words that merely stand in the same texts as insults, or in many near copies of one toxic text,
    add nothing to them and go. An entry is needed by a text if fewer than two of its words are told
    by needed entries before it, and stays if LEAST_TEXTS texts need it. All entries are judged at
    once by those that stayed the last time, until nothing changes; each time at least one more entry
    from the first on is settled.
    """
    places = {entry: place for place, entry in enumerate(entries)}

    def telling_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in batch["words"].to_pylist():
                told = [sorted(places[e] for e in _entries(word) if e in places) for word in words.split()]
                found.append(sorted(filter(None, told)))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.list_(pa.int32())))], ["told"])

    texts = toxic.select("words").mapInArrow(telling_words, "told array<array<int>>").where(F.size("told") > 0)
    texts = cut_lineage(texts.groupBy("told").agg(F.count(F.lit(1)).alias("n")))
    stay = np.ones(len(entries), bool)
    while True:
        needs = np.zeros(len(entries), np.int64)
        for place, n in texts.mapInArrow(_needs(stay), "place int, n bigint").groupBy("place").agg(F.sum("n")).collect():
            needs[place] = n
        before, stay = stay, needs >= LEAST_TEXTS
        if (stay == before).all():
            return {entry for entry, place in places.items() if stay[place]}


def _needs(stay: np.ndarray):
    """Count the texts that need each entry, if those in ``stay`` tell their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needs: Counter = Counter()
        for batch in batches:
            for words, n in zip(batch["told"].to_pylist(), batch["n"].to_pylist()):
                told_by = [next((place for place in word if stay[place]), len(stay)) for word in words]
                second = sorted([*told_by, len(stay)])[1]
                for place in {place for word, first in zip(words, told_by) for place in word if place <= min(first, second)}:
                    needs[place] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(needs), pa.int32()), pa.array(list(needs.values()), pa.int64())], ["place", "n"])

    return count


def _readings(model: ToxicityModel, documents: DataFrame) -> DataFrame:
    """doc_id, a hash of the text (null without one) and its evidence."""
    text_id = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return documents.select("doc_id", text_id.alias("id"), evidence_of(model, F.col("text")).alias("evidence"))


def _calibrate(model: ToxicityModel, readings: DataFrame, known: DataFrame) -> None:
    """Logistic regression on the evidence of all labelled texts alone, slightly held back, by Newton's method."""
    texts = readings.groupBy("id").agg(F.max("evidence").alias("evidence")).join(known, "id")
    texts = texts.withColumn("evidence", F.least("evidence", F.lit(MOST_EVIDENCE)))
    # Texts of nearly equal evidence count together, with their mean, so that few rows come back however many texts there are.
    alike = texts.groupBy(F.round("evidence", EVIDENCE_DECIMALS), "toxic").agg(F.avg("evidence").alias("evidence"), F.count(F.lit(1)).alias("n"))
    evidence, toxic, counts = np.array(alike.select("evidence", "toxic", "n").collect(), float).T
    features = np.stack([evidence, np.ones(len(evidence))], axis=1)
    weights = np.array([0.5, -2.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (toxic - chance)) - 0.1 * weights
        curve = (features * (counts * chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(2)
        weights = np.clip(weights + np.clip(np.linalg.solve(curve, slope), -1, 1), [0.05, -20], [20, 0])
    model.slope, model.shift = map(float, weights)


def _chance(model: ToxicityModel, evidence: Column) -> Column:
    return 1 / (1 + F.exp(-(model.slope * F.least(evidence, F.lit(MOST_EVIDENCE)) + model.shift)))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The chance from 0 to 1 that a whole text is labelled toxic; null counts as empty."""
    return _chance(model, evidence_of(model, text))


def evidence_of(model: ToxicityModel, text: Column) -> Column:
    """What the lexicon says of a whole text, added up; null counts as empty."""
    readers: list[Reader] = []

    @F.arrow_udf("double")
    def values(texts: pa.Array) -> pa.Array:
        if not readers:
            readers.append(Reader(model))
        return pa.array([readers[0].evidence(t.as_py() or "") for t in texts], pa.float64())

    return values(text)
