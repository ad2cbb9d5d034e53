"""Tokenisation against the tokenizer libraries, on texts made up for the test."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from roadsense.llm import bpe, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
ALPHABET = "aaab  the\n\t\r\x85　'srt12²é漢🙂=-_"


def odd_texts(count):
    rng = random.Random(3)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(count)]
    return ["", " ", "  x", "a" * 3000, "don't we'll", "<|endoftext|>", "a<|endoftext|> b", *texts]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_automaton_encodes_and_decodes_as_the_library(library):
    automaton = bpe.MergeAutomaton(bpe.read_vocabulary())
    for text in odd_texts(3000):
        expected = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(automaton.encode(text), np.int32)
        assert ids.tolist() == expected, text
        assert automaton.decode(ids).decode("utf-8", "replace") == library.decode(expected, skip_special_tokens=False) == text


def test_words_in_use_stay_encoded_among_many_rare_ones(library, monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_WORDS", 40)
    automaton = bpe.MergeAutomaton(bpe.read_vocabulary())
    encoded, plain = [], automaton._chunks._encode
    automaton._chunks._encode = lambda chunk: encoded.append(chunk) or plain(chunk)
    text = " ".join(f"often rare{k}. xq{'abcdefghij'[k % 10] * (k // 10)}zj," for k in range(300))
    assert np.frombuffer(automaton.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoded.count("often") == 1
    assert len(automaton._chunks) + len(automaton._chunks._older) <= 40


def test_columns_of_ids_and_texts(spark):
    tokenizer = bpe.BpeTokenizer(spark)
    texts = spark.createDataFrame([(t,) for t in [None, *odd_texts(50)]], "text string")
    rows = texts.select("text", tokenizer.ids(F.col("text")).alias("ids"), tokenizer.library_ids(F.col("text")).alias("same")).withColumn("back", tokenizer.text(F.col("ids"))).collect()
    assert all(r.ids == r.same and r.back == (r.text or "") for r in rows)


def test_two_million_spaces_in_one_text(spark, library):
    text = "a" + " " * 2_000_000 + "b"
    found = spark.createDataFrame([(text,)], "text string").select(bpe.BpeTokenizer(spark).library_ids(F.col("text"))).first()[0]
    assert found == library.encode(text, add_special_tokens=False).ids


def test_counts_equal_the_unigram_tokenizer():
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    unigram = tokenizers.Tokenizer(tokenizers.models.Unigram(vocabulary, 0, True))
    counter = token_counts.PieceCounter(token_counts.read_pieces(path))
    for text in odd_texts(2000):
        expected = len(unigram.encode("▁" + text.replace(" ", "▁")).ids) if text else 0
        if "<|" not in text:
            assert counter.count(text) == expected, text


def test_packing_places_every_token_once(spark, library):
    rng = random.Random(5)
    rows = [(i, " ".join("word" for _ in range(rng.choice([0, 1, 3, 500, 1023, 1024, 2500])))) for i in range(300)]
    rows += [(300, None), (300, None), (None, "no id")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("length", F.lit("clashing name"))
    pieces = packing.pack(packing.token_pieces(documents, bpe.BpeTokenizer(spark))).collect()
    assert sum(p.length for p in pieces) == sum(1 + len(library.encode(t or "", add_special_tokens=False).ids) for _, t in rows)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert sum(p.length for p in pieces) > 0.97 * 1024 * len(sequences)


def test_plan_uses_each_piece_once():
    histogram = {n: 1 + n * 37 % 91 for n in range(1, 1025)} | {10: 50_000}
    used = dict.fromkeys(histogram, 0)
    for lengths, repeats in packing.plan_packing(histogram):
        assert sum(lengths) <= 1024 and repeats > 0
        for n in lengths:
            used[n] += repeats
    assert used == histogram


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    tokenizer = bpe.BpeTokenizer(spark)
    assert bpe.token_digests(empty, tokenizer).count() == 0
    assert packing.pack(packing.token_pieces(empty, tokenizer)).count() == 0
