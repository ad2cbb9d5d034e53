"""Language identification by a bidirectional gated recurrent network over bytes.

Two recurrent layers read a text's bytes forwards and backwards, and a softmax over both states
gives every position a probability for each language; a document's probabilities are their mean.
Texts are read whole, in stretches of ``STRETCH`` bytes that start with an empty state. The
network is small and is trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsense.llm.shingles import text_slices

#: Different labelled texts read for each language, at most, and snippets taken from each.
SAMPLE_DOCUMENTS = 600
SNIPPETS = 8
SNIPPET_BYTES = 32
STRETCH = 64
HIDDEN = 8
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Weights by name; the first axis of gates, states and biases is the reading direction."""

    languages: tuple[str, ...]
    gates: np.ndarray  # 2, 256, 3 * hidden: what each byte adds to the reset, update and new gates
    states: np.ndarray  # 2, hidden, 3 * hidden
    biases: np.ndarray  # 2, hidden: of the state's part of the new gate
    output: np.ndarray  # 2 * hidden, languages
    shift: np.ndarray  # languages


def new_network(languages: list[str], seed: int = 7) -> ByteNetwork:
    rng = np.random.default_rng(seed)

    def weights(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return ByteNetwork(
        tuple(languages),
        weights(2, 256, 3 * HIDDEN, scale=0.5),
        weights(2, HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
        np.zeros((2, HIDDEN), np.float32),
        weights(2 * HIDDEN, len(languages), scale=0.3),
        np.zeros(len(languages), np.float32),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _step(net: ByteNetwork, side: int, state: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next states after one byte of every text, and what the backward pass needs."""
    given = net.gates[side][column]
    carried = state @ net.states[side]
    both = _sigmoid(given[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
    reset, update = both[:, :HIDDEN], both[:, HIDDEN:]
    inner = carried[:, 2 * HIDDEN :] + net.biases[side]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * inner)
    return new + update * (state - new), reset, update, inner, new


def position_probabilities(net: ByteNetwork, texts: np.ndarray) -> np.ndarray:
    """Language probabilities of every byte: texts (rows of bytes) by position by language."""
    n, length = texts.shape
    logits = np.empty((length, n, len(net.languages)), np.float32)
    for side, positions in enumerate((range(length), range(length - 1, -1, -1))):
        state = np.zeros((n, HIDDEN), np.float32)
        own = net.output[side * HIDDEN : (side + 1) * HIDDEN]
        for t in positions:
            state = _step(net, side, state, texts[:, t])[0]
            if side:
                logits[t] += state @ own
            else:
                logits[t] = state @ own + net.shift
    np.exp(logits - logits.max(2, keepdims=True), out=logits)
    logits /= logits.sum(2, keepdims=True)
    return logits.transpose(1, 0, 2)


def gradients(net: ByteNetwork, texts: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all positions, and its gradient for each weight array."""
    n, length = texts.shape
    kept: list[list] = [[], []]
    states = np.zeros((2, length, n, HIDDEN), np.float32)
    orders = (range(length), range(length - 1, -1, -1))
    for side, positions in enumerate(orders):
        state = np.zeros((n, HIDDEN), np.float32)
        for t in positions:
            before = state
            state, *rest = _step(net, side, state, texts[:, t])
            states[side, t] = state
            kept[side].append((t, before, *rest))
    both = np.concatenate([states[0], states[1]], axis=2)
    logits = both @ net.output + net.shift
    logits -= logits.max(2, keepdims=True)
    chances = np.exp(logits)
    chances /= chances.sum(2, keepdims=True)
    loss = -float(np.log(chances[:, np.arange(n), labels] + 1e-9).mean())
    chances[:, np.arange(n), labels] -= 1
    chances /= n * length
    back = {name: np.zeros_like(getattr(net, name)) for name in ("gates", "states", "biases")}
    back["output"] = np.einsum("tnh,tnl->hl", both, chances, optimize=True)
    back["shift"] = chances.sum((0, 1))
    into = chances @ net.output.T
    for side in (0, 1):
        carried = np.zeros((n, HIDDEN), np.float32)
        for t, before, reset, update, inner, new in reversed(kept[side]):
            own = into[t, :, side * HIDDEN : (side + 1) * HIDDEN] + carried
            to_new = own * (1 - update) * (1 - new * new)
            to_update = own * (before - new) * update * (1 - update)
            to_reset = to_new * inner * reset * (1 - reset)
            given = np.concatenate([to_reset, to_update, to_new], axis=1)
            through = np.concatenate([to_reset, to_update, to_new * reset], axis=1)
            np.add.at(back["gates"][side], texts[:, t], given)
            back["states"][side] += before.T @ through
            back["biases"][side] += (to_new * reset).sum(0)
            carried = own * update + through @ net.states[side].T
    return loss, back


def train(snippets: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 220, batch: int = 384) -> ByteNetwork:
    """Fit a network to snippets (rows of bytes) with Adam; labels index languages, drawn evenly."""
    net = new_network(languages)
    rng = np.random.default_rng(11)
    by_language = [np.flatnonzero(labels == k) for k in range(len(languages))]
    first = {name: 0.0 for name in ("gates", "states", "biases", "output", "shift")}
    second = dict(first)
    for step in range(1, steps + 1):
        drawn = rng.integers(0, len(languages), batch)
        rows = np.array([by_language[k][rng.integers(len(by_language[k]))] for k in drawn])
        _, back = gradients(net, snippets[rows], drawn)
        rate = 0.02 * min(1.0, 2 * (1 - (step - 1) / steps))
        for name, slope in back.items():
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope * slope
            change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            setattr(net, name, (getattr(net, name) - rate * change).astype(np.float32))
    return net


def learn_languages(documents: DataFrame) -> ByteNetwork | None:
    """Train on documents (text, lang), or give None when no text with letters has a lang.

    At most SAMPLE_DOCUMENTS different texts of each language are read, drawn by a hash of the text,
    with snippets spread evenly over each whole text. Copies count once, so that a language whose
    documents are mostly copies is learnt like any other.
    """
    labelled = documents.where(F.col("lang").isNotNull() & has_letters(F.col("text"))).select("text", "lang", F.xxhash64("text").alias("hash"))
    sizes = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return None
    # Twice the share wanted, so that chance leaves no language short; the rank then cuts each to size.
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 2 * SAMPLE_DOCUMENTS / n)]), F.col("lang"))
    drawn = labelled.where(F.pmod("hash", F.lit(1 << 30)) < share * (1 << 30))
    at = F.transform(F.sequence(F.lit(0), F.lit(SNIPPETS - 1)), lambda k: F.substr("text", (1 + k * F.length("text") / SNIPPETS).cast("int"), F.lit(SNIPPET_BYTES)))
    different = drawn.select("lang", "hash", at.alias("snippets")).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("hash", F.lit(1 << 30)), "hash", "snippets"))
    rows = different.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS).select("lang", "snippets").collect()
    rows.sort()
    languages = sorted({r["lang"] for r in rows})
    texts = [(s.encode()[:SNIPPET_BYTES].ljust(SNIPPET_BYTES), languages.index(r["lang"])) for r in rows for s in r["snippets"] if s]
    return train(np.array([np.frombuffer(t, np.uint8) for t, _ in texts]), np.array([k for _, k in texts]), languages)


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def text_probabilities(net: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean position probabilities of consecutive texts, whole texts always."""
    sizes = np.diff(offsets)
    stretches = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), stretches)
    start = offsets[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    length = np.minimum(STRETCH, offsets[text + 1] - start)
    sums = np.zeros((len(sizes), len(net.languages)))
    padded = np.concatenate([data, np.full(STRETCH, 32, np.uint8)])
    for first in range(0, len(text), 4096):
        part = slice(first, first + 4096)
        inside = np.arange(STRETCH) < length[part, None]
        rows = np.where(inside, padded[start[part, None] + np.arange(STRETCH)], np.uint8(32))
        np.add.at(sums, text[part], np.einsum("ntl,nt->nl", position_probabilities(net, rows), inside.astype(np.float32), optimize=True))
    return sums / np.maximum(sizes, 1)[:, None]


def language(net: ByteNetwork | None, text: Column) -> Column:
    """Struct of lang_pred and score (its probability) for each text.

    A text that is null or has no letters is ``und`` with score 0, as is every text without a network.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        return nothing

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        chances = np.concatenate([np.zeros((0, len(net.languages))), *(text_probabilities(net, *part) for part in text_slices(texts))])
        names = np.array(net.languages, object)[chances.argmax(1)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.clip(chances.max(1), 0, 1))], ["lang_pred", "score"])

    return F.when(has_letters(text), identify(text)).otherwise(nothing)
