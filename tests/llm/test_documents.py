"""Document operators against brute force and held-out labels, on rows made up for the test."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from roadsense.llm import language_id, near_duplicates, toxicity
from roadsense.llm.fingerprints import as_text, fingerprint, likeness, phrase_names
from roadsense.llm.shingles import mix
from roadsense.sources.tables import read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(8)
    rows = []
    for group in range(12):
        base = [rng.choice("abcdefghijk") * rng.randint(1, 4) + str(rng.randint(0, 60)) for _ in range(rng.choice([4, 5, 60, 200]))]
        for _ in range(8):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 60))):
                words[rng.randrange(len(words))] = "changed"
            rows.append((len(rows), "  ".join(words).upper() if rng.random() < 0.3 else "\t".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "Én ÉN"), (1004, "én én"), (1005, "Én ÉN")]
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(component)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if component == before:
            break
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("signature", F.lit(1))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {i: r.component_id for i, r in found.items()} == component
    assert all(r.n_shingles == len(sets[i]) and r.kept == (component[i] == i) for i, r in found.items())
    kept = near_duplicates.without_duplicates(documents.union(documents))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_fingerprints_follow_shared_passages(spark, sf001):
    texts = read_table(spark, sf001, "documents").where("length(text) > 600").select("text")
    shifted = F.concat(F.lit("something else in front. "), "text")
    same = texts.select(likeness(fingerprint(F.col("text")), fingerprint(F.col("text"))).alias("x"), likeness(fingerprint(F.col("text")), fingerprint(shifted)).alias("y")).agg(F.min("x"), F.min("y")).first()
    assert same[0] == 1.0 and same[1] > 0.5
    odd = spark.createDataFrame([(None, ""), ("", "a b"), ("x", "x")], "a string, b string")
    assert [r[0] for r in odd.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()] == [1.0, 0.0, 1.0]


def plain_phrases(symbols):
    """Names of a text's phrases, symbol by symbol."""
    runs = []
    for s in symbols:
        if runs and runs[-1][0] == s:
            runs[-1][1] += 1
        else:
            runs.append([s, 1])
    symbols = [one(mix, s + n) if n > 1 else s for s, n in runs]
    labels = symbols
    for bits in (64, 8, 8):
        before = [~labels[0] % 2**bits, *labels[:-1]]
        lowest = [((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in zip(labels, before)]
        labels = [2 * k + (a >> k & 1) for k, a in zip(lowest, labels)]
    cuts = [0, *(k for k in range(1, len(labels) - 1) if labels[k - 1] < labels[k] >= labels[k + 1])]
    spans = zip(cuts, [*cuts[1:], len(symbols)])
    return [one(mix, sum(s * 0xD1342543DE82EF95**k for k, s in enumerate(symbols[a:b]))) for a, b in spans]


def one(function, value):
    return int(function(np.array([value % 2**64], np.uint64))[0])


def test_phrases_equal_a_plain_parser():
    rng = random.Random(4)
    texts = [[one(mix, rng.choice([1, 2, 3, 9])) for _ in range(rng.choice([1, 2, 3, 30, 200]))] for _ in range(40)]
    symbols, offsets = np.array([s for t in texts for s in t], np.uint64), np.cumsum([0, *map(len, texts)])
    powers = np.array([pow(0xD1342543DE82EF95, k, 1 << 64) for k in range(len(symbols))], np.uint64)
    inverses = np.array([pow(0xD1342543DE82EF95, -k, 1 << 64) for k in range(len(symbols))], np.uint64)
    for _ in range(2):
        symbols, offsets = phrase_names(symbols, offsets, powers, inverses)
        texts = [plain_phrases(t) for t in texts]
        assert [symbols[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == texts


def test_a_fingerprint_does_not_depend_on_other_texts(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abc de") for _ in range(rng.randint(0, 90))) for _ in range(60)]
    for order in (texts, texts[::-1]):
        rows = spark.createDataFrame([(t,) for t in order], "text string").coalesce(1)
        found = {r[0]: r[1] for r in rows.select("text", as_text(fingerprint(F.col("text")))).collect()}
        alone = spark.createDataFrame([(t,) for t in texts[:8]], "text string").repartition(8, "text")
        assert all(len(f) == 512 for f in found.values())
        assert all(found[r[0]] == r[1] for r in alone.select("text", as_text(fingerprint(F.col("text")))).collect())
        texts_found = found if order is texts else {t: found[t] == texts_found[t] for t in found}
    assert all(texts_found.values())


def test_gradients_equal_differences():
    net = language_id.new_network(["a", "b", "c"])
    for name in ("gates", "states", "biases", "output", "shift"):
        setattr(net, name, getattr(net, name).astype(float))
    texts, labels = np.arange(20, dtype=np.uint8).reshape(4, 5), np.array([0, 1, 2, 1])
    _, slopes = language_id.gradients(net, texts, labels)
    for name, slope in slopes.items():
        weights, at = getattr(net, name), np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights[at] += 1e-4
        above = language_id.gradients(net, texts, labels)[0]
        weights[at] -= 2e-4
        below = language_id.gradients(net, texts, labels)[0]
        weights[at] += 1e-4
        assert abs((above - below) / 2e-4 - slope[at]) < 1e-3


def test_languages_of_held_out_documents(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    held_out = F.col("doc_id") % 4 == 0
    network = language_id.learn_languages(documents.where(~held_out))
    found = documents.where(held_out).select("lang", language_id.language(network, F.col("text")).alias("found"))
    assert found.agg(F.avg((F.col("lang") == F.col("found.lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {tuple(r[0]) for r in odd.select(language_id.language(network, F.col("text"))).collect()} == {("und", 0.0)}
    assert language_id.learn_languages(documents.where("false")) is None


def test_a_language_of_copies_is_learnt(spark):
    rng = random.Random(2)
    rows = [(" ".join(rng.choice(["the", "house", "with", "green", "window", "thought"]) for _ in range(30)), "en") for _ in range(50)]
    documents = spark.createDataFrame(rows, "text string, lang string")
    for number, lang in enumerate(["xa", "xb", "xc", "xd"]):
        template = f"{'žluťoučký kůň' if number % 2 else 'быстрая лиса'} {number} " * 8
        documents = documents.union(spark.range(20_000).select(F.lit(template), F.lit(lang)))
    assert language_id.learn_languages(documents).languages == ("en", "xa", "xb", "xc", "xd")


def test_toxicity_of_held_out_documents(spark, sf001):
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    held_out = F.col("doc_id") % 3 == 0
    model = toxicity.learn_toxicity(documents, labels.where(~held_out))
    scored = documents.where(held_out).join(labels, "doc_id").select("toxic", (toxicity.toxicity(model, F.col("text")) >= 0.5).cast("int").alias("found"))
    counts = {tuple(r)[:2]: r["count"] for r in scored.groupBy("toxic", "found").count().collect()}
    assert counts.get((0, 1), 0) <= 0.03 * counts[0, 0]
    assert counts[1, 1] > counts.get((1, 0), 0)


def test_toxicity_counts_every_labelled_text(spark):
    """Ten insults of four texts each among 30,000; all words are made up for the test."""
    insults = [f"{a}{b}" for a in ("zorb", "quim", "flark", "drosk", "wumb") for b in ("ulak", "ineth")]
    rows = [(k, f"what a {insults[k % 10]} said number {k}", 1) for k in range(40)]
    clean = spark.range(40, 30_000).select("id", F.concat(F.lit("what a day said number "), "id"), F.lit(0))
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").union(clean).repartition(8)
    documents, labels = texts.select("doc_id", "text"), texts.select("doc_id", "toxic")
    model = toxicity.learn_toxicity(documents.union(documents), labels)
    reader = toxicity.Reader(model)
    assert all(reader.evidence(f"what a {insult}") > 0 for insult in insults)
    scores = toxicity.score_documents(documents, labels).join(labels, "doc_id").groupBy("toxic").agg(F.min("score"), F.max("score"), F.count("*")).collect()
    (_, _, highest, n_clean), (_, lowest, _, n_toxic) = sorted(scores)
    assert highest < 0.5 < lowest and (n_clean, n_toxic) == (29_960, 40)


def test_needed_entries_equal_a_choice_one_by_one(spark):
    rng = random.Random(3)
    entries = [f"w{chr(97 + k)}" for k in range(20)] + ["^long", "^longe"]
    words = entries[:20] + ["longer", "longest", "other"]
    texts = [rng.sample(words, rng.randint(0, 5)) for _ in range(60)]
    told, needed = [set() for _ in texts], set()
    for entry in entries:
        held = [{w for w in text if w == entry or entry[0] == "^" and w.startswith(entry[1:]) and len(w) >= len(entry)} for text in texts]
        if sum(len(t) < 2 and bool(h - t) for t, h in zip(told, held)) >= toxicity.LEAST_TEXTS:
            needed.add(entry)
            told = [t | h for t, h in zip(told, held)]
    assert 0 < len(needed) < len(entries)
    assert toxicity.needed_entries(spark.createDataFrame([(" ".join(t),) for t in texts], "words string"), entries) == needed


def insult_reader():
    """A reader that knows a few words; the insults are made up of plain English ones."""
    letters = np.full((27, 27, 27), -3.0)
    words = {w: -6.0 for w in ("idiot", "moron", "stupid", "and", "what", "you", "into", "the", "a", "in", "to", "of")}
    return toxicity.Reader(toxicity.ToxicityModel(letters, words, {"idiot": 4.0, "moron": 3.0, "^stup": 2.0}))


def test_disguised_words_are_restored():
    reader = insult_reader()
    for disguised in ("st.up.id", "stuuupid", "s t u p i d", "$tupid", "$  7\nU.p 1 d", "STUPID", "stu pid"):
        assert reader.words(f"and {disguised} of".lower()) == ["and", "stupid", "of"], disguised
        assert reader.evidence(f"and {disguised} of") == 2.0, disguised
    for disguised in ("youid1ot", "i  d  i  o  t", "i\nd\ni\no\nt", "id iot", "1d10t", "x" * 500 + " idiot " + "y" * 500):
        assert reader.evidence(disguised) == 4.0, disguised
    assert reader.words("what a m o r o n!") == ["what", "a", "moron"]
    assert reader.evidence("m o r o n i d i o t") == 7.0
    assert reader.evidence("1diot" * 2_000) == 8_000.0
    for clean in ("", " \n", "in to the", "2019-10-01 $100", "id", "—…", "x" * 100_000, "a " * 50_000):
        assert reader.evidence(clean) == 0.0, clean[:20]


def test_places_hold_every_word_that_counts():
    reader, rng = insult_reader(), random.Random(6)
    for _ in range(300):
        text = "".join(rng.choice([*"idotmrn 1.", "idiot", "m0ron", " the ", " of "]) for _ in range(rng.randint(1, 12)))
        if reader._odds(text) or any(map(reader._odds, reader.words(text))):
            assert any(reader.places(text)), text


def test_toxicity_of_odd_tables(spark, sf001):
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    for model in (toxicity.learn_toxicity(documents.where("false"), labels), toxicity.learn_toxicity(documents, labels.where("toxic = 0"))):
        assert not model.lexicon
        odd = spark.createDataFrame([(None,), ("",), ("idiot",)], "text string")
        assert all(0 <= r[0] < 0.5 for r in odd.select(toxicity.toxicity(model, F.col("text"))).collect())
    clashing = documents.withColumn("toxic", F.lit("x")).withColumn("word", F.lit(1)).withColumn("entry", F.lit(1))
    assert toxicity.learn_toxicity(clashing, labels.withColumn("text", F.lit("x"))).lexicon == toxicity.learn_toxicity(documents, labels).lexicon
