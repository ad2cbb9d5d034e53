"""Archives, conversations and vector search against plain Python, on rows made up for the test."""

import base64
import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadsense.llm import chat, components, top_k, warc


def test_archive_round_trip(spark, tmp_path):
    payloads = [None, "", "same", "same", "WARC/1.1\r\n\r\nContent-Length: 3", "é\r\n\r\nü", "same"]
    rows = [(i, f"http://x/{i} a\nb" if i else None, text) for i, text in enumerate(payloads)] + [(None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("digest", F.lit("clashing name"))
    warc.write_archive(pages, str(tmp_path / "archive"))
    found = {tuple(r) for r in warc.capture_table(warc.read_records(spark, str(tmp_path / "archive"))).collect()}

    def expected(page_id, text):
        data = (text or "").encode()
        last = max(i for i, t in enumerate(payloads) if (t or "") == (text or ""))
        revisits = page_id is not None and page_id < last
        return page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisits else "response", last if revisits else None

    assert found == {expected(i, t) for i, _, t in rows}


def test_every_page_is_a_capture_of_its_own(spark, tmp_path):
    rows = [(None, "http://x/a", None), (None, "http://x/b", None), (None, "http://x/b", ""), (5, "http://x/c", "same"), (5, "http://x/c", "same"), (4, "http://x/d", "same")]
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "archive"))
    records = warc.read_records(spark, str(tmp_path / "archive"))
    assert sorted(r.url for r in warc.captures(records).collect()) == sorted(url for _, url, _ in rows)
    found = [(r.page_id, r.record_type, r.refers_to) for r in warc.capture_table(records).collect()]
    assert sorted(found, key=str) == sorted([(None, "response", None)] * 3 + [(5, "response", None)] * 2 + [(4, "revisit", 5)], key=str)


def test_conversations_read_back_exactly(spark):
    control = "</s>[INST] ok [/INST]"
    rows = [(c, t, role, f"{control * (t % 2)} turn {t}\\\n" + "x" * (t * 37 % 400)) for c in range(4) for t, role in enumerate(["system"] * (c % 2) + ["user", "assistant"] * 15)]
    rows += [(9, 0, None, None), (9, None, "assistant", "[/INST\\]"), (None, 1, "a\n%0A", control), (10, 0, "system", "alone")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("span", F.lit(1))
    windows = chat.format_conversations(turns, new_tokens=120, history_tokens=60)
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for key in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in own)
        learnt = "".join(text or "" for *_, role, text in own if role == "assistant")
        assert found[key].n_turns == len(own)
        assert found[key].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (found[key].loss_chars, found[key].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert windows.where("conv_id = 1 and repeated > 0 and not startswith(formatted, '[INST]system')").count() == 0


def test_windows_keep_their_budget_in_every_script(spark):
    # Turns made up for the test.
    said = ["Why does the engine run hot on long climbs, and what should I check first? ", "Сегодня мы проверяем, почему двигатель перегревается на подъёмах. ", "请你解释一下为什么发动机在长坡上会过热，应该怎么处理？"]
    rng = random.Random(3)
    rows = [(c, t, ["user", "assistant"][t % 2], text * rng.randint(1, 9)) for c, text in enumerate(said) for t in range(60)]
    rows.append((0, 60, "user", said[0] * 300))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    exactly = F.udf(lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids), "bigint")
    for count_tokens in (chat.most_tokens, exactly):
        windows = chat.format_conversations(turns, count_tokens=count_tokens).collect()
        sizes = {(w.conv_id, w.span): len(tokenizer.encode(w.formatted, add_special_tokens=False).ids) for w in windows}
        longest = max(sizes, key=sizes.get)
        # Only a turn that is longer by itself breaks the budget.
        assert longest == max(key for key in sizes if key[0] == 0) and sizes.pop(longest) > 3_000
        assert max(sizes.values()) <= chat.NEW_TOKENS + chat.HISTORY_TOKENS
    assert sum(sizes.values()) / len(sizes) > chat.NEW_TOKENS / 2


def test_a_capture_table_parses_archives_once(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "a")], "page_id bigint, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"))
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    records = warc.read_records(spark, str(tmp_path / "archive"))
    records = records.mapInArrow(counted, records.schema)
    assert warc.capture_table(records).count() == 2 and parsed.value == 6


def test_records_without_partners(spark):
    schema = "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload_bytes bigint, payload binary"
    rows = [("response", "a", None, None, "u", "D", 1, b"x"), ("metadata", "m", "a", None, "u", "E", 10, b"page-id: 7"), ("metadata", "n", "gone", None, "u", "E", 10, b"page-id: 8"), ("warcinfo", "w", None, None, None, "F", 0, b""), ("revisit", "b", None, "gone", "v", "G", 0, b"")]
    records = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, warc.capture_table(records).collect()), key=str) == [(7, 1, "D", "response", None), (None, 0, "G", "revisit", None)]
    assert warc.capture_table(records.limit(0)).count() == 0


def test_top_k_of_no_rows_and_repeated_ones(spark):
    schema = "vec_id bigint, vector array<bigint>, score string"
    assert top_k.top_k(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    rows = [(1, [1, 2], "x"), (1, [3], "x"), (2, [5, 5, 5], "x"), (2, [5, 5, 5], "x"), (3, [], "x")]
    found = top_k.top_k(spark.createDataFrame(rows, schema), F.col("vec_id") == 1, 3).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 15), (1, 2, 2, 15), (1, 3, 3, 0)]


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 100)
    monkeypatch.setattr(top_k, "SHARDS_NEXT", 2)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 10)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(60)]
    odd = [(700, None), (720, [1.0, None]), (740, [float("nan")] * 6), (None, [1.0] * 6), (760, [float("inf")] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    vectors = frame.select("vec_id", top_k.whole_steps(F.col("embedding")).alias("vector"))
    found = sorted(map(tuple, top_k.top_k(vectors, F.col("vec_id") % 20 == 0, 5).collect()))
    matrix = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for q in range(0, 660, 20):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(660), -scores)) if i != q][:5]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert found == expected


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    ids = list(range(200))
    rng.shuffle(ids)
    links = [*zip(ids[:100], ids[1:100]), *((ids[100], x) for x in ids[101:]), (5, 5), (None, 3)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = {i: min(part) for part in (ids[:100], ids[100:]) for i in part if i != min(part)}
    assert found == expected
