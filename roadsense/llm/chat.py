"""Conversations as training text: windows of whole turns under a token budget, with a loss mask.

Only DataFrame functions are used. A turn is written as ``[INST]role`` or, for the assistant,
``<s>role``, a line feed, its text, and ``[/INST]`` or ``</s>``. These four control strings get a
backslash before their last letter where a text holds them, and one more where it already has
some, so reading a turn back gives its exact text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: New tokens in a window, tokens of earlier turns repeated before them, and turns looked back at.
NEW_TOKENS = 768
HISTORY_TOKENS = 192
HISTORY_TURNS = 4
_CONTROL = r"(\[/?INST\\*|</?s\\*)"


def escape(text: Column) -> Column:
    """Mark the control strings that a text holds itself."""
    return F.regexp_replace(text, _CONTROL + r"([\]>])", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that escape() was given."""
    return F.regexp_replace(text, _CONTROL + r"\\([\]>])", "$1$2")


def most_tokens(text: Column) -> Column:
    """More tokens than byte-level BPE makes of ordinary text in any script.

    Half a token for every character, half a one more for digits, signs and line feeds, and one for
    every further byte of a letter: 1.5 for a Cyrillic letter, 2.5 for a Chinese one.
    """
    signs = F.regexp_count(text, F.lit(r"[^\p{L} ]"))
    return F.ceil(F.octet_length(text) - F.length(text) / 2 + signs / 2)


def format_conversations(
    turns: DataFrame, new_tokens: int = NEW_TOKENS, history_tokens: int = HISTORY_TOKENS, count_tokens: Callable[[Column], Column] = most_tokens
) -> DataFrame:
    """Cut each conversation into windows of whole turns.

    turns: conv_id, turn, role and text; other columns are ignored. count_tokens tells the tokens of
    a turn as written. By prefix sums of these, the turns that begin within the same three quarters
    of new_tokens are a span; where the last one makes it longer than new_tokens, that turn is a span
    of its own, the only kind that may be longer. Each span but the first
    is preceded by the conversation's system turn (its first turn, if that is one), and by up to
    four earlier turns of at most history_tokens together. Turns are ordered by turn, role and
    text, nulls first; a null role or text is empty, and a null conv_id is a conversation.

    Returns conv_id, span (rising, with gaps), formatted, repeated (turns at its start that an
    earlier window holds as new) and targets: start (from 1) and length of each new assistant
    text in formatted. Repeated assistant turns are no targets, so each is learnt once.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role = F.coalesce("role", F.lit(""))
    body = escape(F.coalesce("text", F.lit("")))
    learnt = role == "assistant"
    head = F.concat(F.when(learnt, "<s>").otherwise("[INST]"), F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("\n"))
    shown = turns.select("conv_id", "turn", "role", "text", learnt.alias("learnt"), F.length(body).alias("chars"), F.concat(head, body, F.when(learnt, "</s>").otherwise("[/INST]")).alias("shown"))
    shown = shown.withColumn("tokens", F.greatest(count_tokens(F.col("shown")), F.lit(1))).withColumn("seq", F.row_number().over(order))
    shown = shown.withColumn("is_system", (F.col("seq") == 1) & F.coalesce(F.col("role") == "system", F.lit(False)))
    shown = shown.withColumn("system", F.first(F.when(F.col("is_system"), F.col("shown"))).over(order))

    end = F.sum(F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = shown.withColumn("end", end)
    begin = F.col("end") - F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))
    placed = placed.withColumn("begin", begin).withColumn("stretch", F.floor(F.col("begin") / (new_tokens * 3 // 4)))
    too_long = F.col("end") - F.min("begin").over(Window.partitionBy("conv_id", "stretch")) > new_tokens
    placed = placed.withColumn("own_span", 2 * F.col("stretch") + too_long.cast("int"))
    placed = placed.withColumn("span", F.when(F.col("is_system"), F.coalesce(F.lead("own_span").over(order), F.lit(0))).otherwise(F.col("own_span")))

    earlier = [F.struct(F.lag("shown", k).over(order).alias("shown"), (F.col("end") - F.col("tokens") - F.lag("end", k).over(order) + F.lag("tokens", k).over(order)).alias("reach"), F.lag("is_system", k).over(order).alias("is_system")) for k in range(HISTORY_TURNS, 0, -1)]
    starts = F.lag("span").over(order) != F.col("span")
    history = F.filter(F.array(*earlier), lambda t: ~t["is_system"] & (t["reach"] <= history_tokens))
    placed = placed.withColumn("history", F.when(starts, history["shown"]))
    before = F.when(F.col("history").isNotNull(), F.concat(F.coalesce("system", F.lit("")), F.array_join("history", "")))
    repeated = F.when(F.col("history").isNotNull(), F.size("history") + F.col("system").isNotNull().cast("int")).otherwise(0)
    pieces = placed.select("conv_id", "span", "seq", "learnt", "chars", repeated.alias("repeated"), F.concat(F.coalesce(before, F.lit("")), "shown").alias("piece"))

    within = Window.partitionBy("conv_id", "span").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.length("piece")).over(within) - F.col("chars") - len("</s>") + 1
    pieces = pieces.withColumn("target", F.when(F.col("learnt"), F.struct(start.alias("start"), F.col("chars").cast("bigint").alias("length"))))
    windows = pieces.groupBy("conv_id", "span").agg(F.sort_array(F.collect_list(F.struct("seq", "piece", "target"))).alias("pieces"), F.max("repeated").alias("repeated"))
    return windows.select("conv_id", "span", F.array_join("pieces.piece", "").alias("formatted"), "repeated", F.filter("pieces.target", lambda t: t.isNotNull()).alias("targets"))


def read_windows(windows: DataFrame) -> DataFrame:
    """The new turns of each window (role and text) and its unescaped target texts, from formatted."""
    parts = F.split("formatted", r"\[/INST\]|</s>")
    new = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))

    def turn(part: Column) -> Column:
        role = F.regexp_replace(F.substring_index(part, "\n", 1), r"^(\[INST\]|<s>)", "")
        role = unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))
        return F.struct(role.alias("role"), unescape(F.substr(part, F.instr(part, "\n") + 1)).alias("text"))

    targets = F.transform("targets", lambda t: unescape(F.substr("formatted", t["start"].cast("int"), t["length"].cast("int"))))
    return windows.select("conv_id", "span", F.transform(new, turn).alias("turns"), targets.alias("targets"), F.length("formatted").alias("chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Digests of what the windows of each conversation hold, read back from their text.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each turn),
    loss_chars and loss_sha256 (all target texts in order) and formatted_chars.
    """
    read = read_windows(windows)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read.select("conv_id", F.struct("span", said.alias("said"), F.array_join("targets", "").alias("learnt")).alias("part"), F.size("turns").alias("n"), "chars")
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    learnt = F.array_join("parts.learnt", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        "formatted_chars",
    )
