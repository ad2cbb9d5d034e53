"""Byte-level BPE as an automaton over token arcs: encode and decode text columns.

The merges are compiled one by one into a deterministic automaton whose accepted paths are
exactly the token sequences that BPE produces. A merge (a, b) -> c applies one gadget: the state
that a's arcs enter loses its arc b, and every state with an arc a gains an arc c. Each gadget is
stored as those two facts, so the automaton takes memory in proportion to the merges; a
transition between two tokens is resolved from them once and then kept in a table. A word is
encoded by the one path that spells it, and decoded by joining the labels of its arcs. Every
beginning of a path is the path of what it spells, so words share the paths of their beginnings.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The word split of byte-level BPE vocabularies; white space is Unicode's White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: A space between white space and more of it, or the end: there a split at spaces is not a split of words.
SPACE_RUN = re.compile(rf"[{SPACE}] (?:[{SPACE}]|\Z)")
SPACES = re.compile(rf"[{SPACE}]+")
#: Longest run of white space given to tiktoken, whose word split fails on a run of about a million.
LONGEST_SPACES = 100_000
#: Encoded words, and as many texts between spaces, kept by each Python worker, about 200 bytes each.
KEPT_WORDS = 800_000
#: Bytes of the longest label that is looked for, and of the longest word whose beginnings are kept.
LONGEST_LABEL, LONGEST_KEPT = 256, 64


@dataclass(frozen=True)
class BpeVocabulary:
    """Labels of the arcs by id, merges as id triples in rank order, and whole-text special tokens."""

    labels: tuple[bytes, ...]
    merges: tuple[tuple[int, int, int], ...]
    special: tuple[tuple[str, int], ...]


def read_vocabulary(path: str | None = None) -> BpeVocabulary:
    """Read a tokenizer file of the JSON format with a byte-level BPE model.

    path: the file; by default byte_bpe_50k.json in the folder named by TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = json.load(file)
    ids = content["model"]["vocab"]
    special = tuple((t["content"], t["id"]) for t in content["added_tokens"])
    labels = [b""] * (1 + max([*ids.values(), *(i for _, i in special)]))
    byte_of = _byte_letters()
    for token, i in ids.items():
        labels[i] = bytes(byte_of[letter] for letter in token)
    for token, i in special:
        labels[i] = token.encode()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
    return BpeVocabulary(tuple(labels), tuple((ids[a], ids[b], ids[a + b]) for a, b in pairs), special)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file: itself, or from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class MergeAutomaton:
    """The automaton of a vocabulary, with encoding and decoding of texts."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.labels = vocabulary.labels
        self._special = dict(vocabulary.special)
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._removed: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        self._steps: dict[tuple[int, int], bool] = {}
        self._joins: dict[bytes, bool] = {}
        merged = {c for _, _, c in vocabulary.merges}
        self._arcs = {_letters(label): i for i, label in enumerate(self.labels) if len(label) == 1 and i not in merged}
        for rank, (a, b, c) in enumerate(vocabulary.merges):
            if self._follows(a, b):
                self._removed[a, b] = rank
                self._made[c] = rank, a, b
                self._arcs[_letters(self.labels[c])] = c
        self._trie = ahocorasick.Automaton()
        for label in self._arcs:
            self._trie.add_word(label, 0)
        self._ids = [array("I", [i]).tobytes() for i in range(len(self.labels))]
        self._backwards = ahocorasick.Automaton()
        #: The longest arc that ends in some letters, and the next shorter one for each arc; letters are read backwards.
        self._last: dict[str, int] = {}
        for label, i in self._arcs.items():
            self._backwards.add_word(label[::-1], 0)
            self._last[label[::-1]] = i
        for label in list(self._last):
            for size in range(1, len(label)):
                if label[:size] not in self._last:
                    self._last[label[:size]] = self._last[label[: size - 1]]
        self._shorter = [self._last.get(_letters(label)[:0:-1], -1) for label in self.labels]
        self._paths = _Kept(self._path)
        self._chunks = _Kept(self._chunk)
        self._flat = np.frombuffer(b"".join(self.labels), np.uint8)
        self._sizes = np.array([len(label) for label in self.labels], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def _follows(self, last: int, token: int) -> bool:
        """Whether the state that last's arcs enter has an arc for token.

        A merged arc enters a copy of its right part's state and is a copy of its left part's
        arc, both as they were when it was made, so only removals up to then count.
        """
        until_last = len(self.labels) + len(self._removed) + 1
        while True:
            part, until = token, until_last + len(self.labels)
            while True:
                rank = self._removed.get((last, part))
                if rank is not None and rank < until_last and rank <= until:
                    return False
                if part not in self._made:
                    break
                until, part, _ = self._made[part]
            if last not in self._made:
                return True
            until_last, _, last = self._made[last]

    def encode_word(self, word: bytes) -> list[int]:
        """The token ids on the path that spells word, found by trying long arcs first."""
        arcs, steps, longest = self._arcs, self._steps, self._trie.longest_prefix
        rest = spelled = _letters(word)
        if rest in arcs:
            return [arcs[rest]]
        path: list[int] = []
        dead: set[int] = set()  # each position is reached by one path only, so one failure settles it
        at, last, size = 0, -1, longest(rest)
        while rest:
            while size:
                token = arcs.get(rest[:size])
                if token is not None and at + size not in dead:
                    if last < 0:
                        break
                    known = steps.get((last, token))
                    if known is None:
                        known = steps[last, token] = self._follows(last, token)
                    if known:
                        break
                size -= 1
            if size:
                path.append(token)
                at += size
                last = token
                rest = spelled[at : at + LONGEST_LABEL]
                size = longest(rest)
            else:
                dead.add(at)
                size = len(self.labels[path.pop()])
                at -= size
                last = path[-1] if path else -1
                rest = spelled[at : at + LONGEST_LABEL]
                size -= 1
        return path

    def _path(self, spelled: str) -> bytes:
        """Token ids of a word of at most LONGEST_KEPT letters: the path of its beginning and one arc more."""
        if spelled in self._arcs:
            return self._ids[self._arcs[spelled]]
        backwards = spelled[::-1]
        token = self._last[backwards[: self._backwards.longest_prefix(backwards)]]
        while True:
            ids = self._ids[token]
            before = self._paths[spelled[: -len(self.labels[token])]]
            join = before[-4:] + ids
            known = self._joins.get(join)
            if known is None:
                known = self._joins[join] = self._follows(int.from_bytes(before[-4:], sys.byteorder), token)
            if known:
                return before + ids
            token = self._shorter[token]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if self._special_pattern and self._special_pattern.search(text):
            parts = self._special_pattern.split(text)
            return b"".join(np.uint32(self._special[p]).tobytes() if k % 2 else self._plain(p) for k, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if SPACE_RUN.search(text):
            return self._words(text)
        first, *chunks = text.split(" ")
        return self._words(first) + b"".join(map(self._chunks.__getitem__, chunks))

    def _words(self, text: str) -> bytes:
        return b"".join(map(self._word, WORDS.findall(text)))

    def _word(self, word: str) -> bytes:
        spelled = word if word.isascii() else _letters(word.encode("utf-8", "surrogatepass"))
        if len(spelled) <= LONGEST_KEPT:
            return self._paths[spelled]
        return array("I", self.encode_word(spelled.encode("latin-1"))).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Token ids of the text between two spaces, with the space before it."""
        if chunk.isalpha():
            return self._word(f" {chunk}")
        start, end = chunk[:-1], chunk[-1:]
        if end.isascii() and start.isalpha():
            return self._chunks[start] + self._word(end)
        return self._words(f" {chunk}")

    def decode(self, ids: np.ndarray) -> bytes:
        """The joined labels of token ids; null or unknown ids have none."""
        ids = ids[(ids >= 0) & (ids < len(self.labels))]
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self._starts[ids] - ends + sizes, sizes)
        return self._flat[shift + np.arange(len(shift))].tobytes()


def _letters(label: bytes) -> str:
    """One letter for each byte."""
    return label.decode("latin-1")


class _Kept(dict):
    """Encoded texts, computed when first asked for; those not asked for in a while are forgotten."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode
        self._older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self._older.get(text)
        if ids is None:
            ids = self._encode(text)
        if len(text) < 100:
            if len(self) >= KEPT_WORDS // 2:
                self._older = dict(self)
                self.clear()
            self[text] = ids
        return ids


@lru_cache(maxsize=2)
def _compiled(vocabulary: BpeVocabulary) -> MergeAutomaton:
    return MergeAutomaton(vocabulary)


@lru_cache(maxsize=2)
def library_encoding(vocabulary: BpeVocabulary) -> tiktoken.Encoding:
    """The vocabulary for tiktoken, which merges in the order of ids."""
    merged = [c for _, _, c in vocabulary.merges]
    if merged != sorted(merged):
        raise ValueError("ids do not follow the order of merges")
    special = dict(vocabulary.special)
    ranks = {label: i for i, label in enumerate(vocabulary.labels) if label and i not in special.values()}
    return tiktoken.Encoding("own", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)


def has_long_spaces(text: str) -> bool:
    return len(text) > LONGEST_SPACES and any(m.end() - m.start() > LONGEST_SPACES for m in SPACES.finditer(text))


class BpeTokenizer:
    """Column functions that encode and decode with one vocabulary.

    The vocabulary (a few MB, whatever the data) is read once by the Spark driver and broadcast;
    every Python worker compiles its automaton once.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._vocabulary = spark.sparkContext.broadcast(read_vocabulary(path))

    def ids(self, text: Column) -> Column:
        """Token ids as array<int>; a null text counts as empty and gives no ids."""
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            automaton = _compiled(vocabulary.value)
            return id_lists(automaton.encode(t or "") for t in _strings(texts))

        return encode(text)

    def library_ids(self, text: Column) -> Column:
        """The same ids by the tiktoken library, in a fraction of the time, for jobs that need ids only.

        Texts with very long runs of white space, which the library cannot split, go through the automaton.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoding = library_encoding(vocabulary.value)

            def encode_one(text: str) -> bytes:
                if has_long_spaces(text):
                    return _compiled(vocabulary.value).encode(text)
                return encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32).tobytes()

            return id_lists(encode_one(t or "") for t in _strings(texts))

        return encode(text)

    def text(self, ids: Column) -> Column:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD, null ids an empty text."""
        vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def decode(lists: pa.Array) -> pa.Array:
            automaton = _compiled(vocabulary.value)
            return pa.array([automaton.decode(x).decode("utf-8", "replace") for x in _id_arrays(lists)], pa.string())

        return decode(ids)


def _strings(texts: pa.Array) -> Iterable[str | None]:
    """The values one by one, so that a batch is never held twice."""
    return (x.as_py() for x in texts)


def id_lists(encoded: Iterable[bytes]) -> pa.Array:
    """Arrow lists of the ids that encode() gives."""
    parts = list(encoded)
    offsets = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def _id_arrays(lists: pa.Array) -> Iterable[np.ndarray]:
    for ids in lists:
        values = ids.values
        yield np.zeros(0, np.int32) if values is None else values.fill_null(-1).to_numpy(zero_copy_only=False)


def token_digests(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Encode and decode every text, and reduce both to a count and digests.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256
    (of the decoded text in UTF-8), one row for each input row. A null text counts as empty.
    """
    encoded = documents.select("doc_id", tokenizer.ids(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", tokenizer.text(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
