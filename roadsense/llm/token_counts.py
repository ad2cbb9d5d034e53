"""Count the tokens of a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each letter, and dynamic
programming keeps the best score and its number of pieces for each prefix. Ties go to the
segmentation whose last piece is longest, as in the tokenizer: a later start must score strictly
more. A letter that no piece holds alone costs ten less than the lowest score and counts one byte
token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Stands for a space in pieces.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Counted words kept by each Python worker.
KEPT_WORDS = 500_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_pieces(path: str | None = None) -> tuple[tuple[str, float], ...]:
    """The normal pieces and their scores of a sentencepiece model file.

    path: the file; by default piece_bpe_32k.model in the folder named by TOKENIZER_DIR.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    normal = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in normal)


class PieceCounter:
    """Counts the pieces of the best segmentation."""

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        self._automaton = ahocorasick.Automaton()
        lowest, self._cuts = 0.0, True
        for piece, score in pieces:
            self._automaton.add_word(piece, (len(piece), score))
            lowest = min(lowest, score)
            self._cuts &= SPACE not in piece.lstrip(SPACE)
        self._automaton.make_automaton()
        self._unknown = lowest - UNKNOWN_PENALTY
        self._kept: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Pieces of a text with a space put before it; none for an empty text.

        No piece holds a space after another letter, so words are counted one by one. With a
        vocabulary where one does, the whole text is one word.
        """
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        kept, total = self._kept, 0
        for word in _WORDS.findall(text) if self._cuts else [text]:
            n = kept.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) < 100:
                    if len(kept) >= KEPT_WORDS:
                        kept.clear()
                    kept[word] = n
            total += n
        return total

    def count_word(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, piece in self._automaton.iter(word):
            ending[last].append(piece)
        best, counts = [0.0], [0]
        for last, matches in enumerate(ending):
            top, count, alone = float("-inf"), 0, False
            for size, score in matches:  # longest first
                score += best[last + 1 - size]
                if score > top:
                    top, count = score, counts[last + 1 - size] + 1
                alone = size == 1
            if not alone and best[last] + self._unknown > top:
                top, count = best[last] + self._unknown, counts[last] + len(word[last].encode("utf-8", "surrogatepass"))
            best.append(top)
            counts.append(count)
        return counts[-1]


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(pieces)


def count_tokens(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """The number of tokens of each text (bigint), 0 for null; path as for read_pieces().

    The vocabulary (about a megabyte, whatever the data) is read by the Spark driver and broadcast.
    """
    pieces = spark.sparkContext.broadcast(read_pieces(path))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(pieces.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)
