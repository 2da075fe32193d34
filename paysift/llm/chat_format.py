"""Format conversations as training text with a loss mask, in Spark expressions only.

A message looks like ``<|im_start|>role\\ntext<|im_end|>\\n``. Neighbouring turns of one
role share a message, in which ``<|im_next|>`` parts them. Control strings inside a text
get a backslash behind their first character (``<\\|im_end|>``), and one more where
they already have some, so the original can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"

#: Control strings of common chat templates, as their first character and the rest.
_CONTROL = r"(\||/?s>|<SYS>>|</SYS>>|/?INST\]|/?SYS>>|start_of_turn>|end_of_turn>|bos>|eos>|pad>)"

#: Turns formatted together before a conversation is put together.
BLOCK = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """conv_id and segments (text, loss) of each conversation; the segments in a row are its training text.

    Takes rows (conv_id, turn, role, text). Turns are sorted by number, then role and
    text; a missing number comes first and repeated rows stay. NULL roles and texts count
    as empty, and rows without conv_id form one conversation. ``loss`` marks exactly the
    texts of ``trained_role``. Other columns are ignored.

    Turns are first put together in blocks of neighbouring numbers, so that a
    conversation with very many turns is sorted and formatted by many tasks. Turns without
    a number have a block of their own.
    """
    rows = turns.select(
        "conv_id", F.floor(F.col("turn") / BLOCK).alias("block"), F.struct(
            F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("said"))
    blocks = rows.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.struct(
            F.when(F.element_at("said", 1)["turn"].isNull(), F.lit(-1)).otherwise(F.lit(0)).alias("unnumbered"), "block",
            F.element_at("said", 1)["role"].alias("first"), F.element_at("said", -1)["role"].alias("last"),
            F.transform("said", lambda turn, i: _segments(turn, i, trained_role)).alias("parts")).alias("piece"))
    pieces = F.sort_array(F.collect_list("piece"))
    return blocks.groupBy("conv_id").agg(pieces.alias("pieces")).select("conv_id", F.flatten(F.concat(
        F.flatten(F.transform("pieces", lambda piece, i: _joined(piece, i))),
        F.array(F.array(_segment(F.lit(END)))))).alias("segments"))


def _segment(text: Column, loss: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (loss if loss is not None else F.lit(False)).alias("loss"))


def _head(role: Column, before: Column, first: Column) -> Column:
    """What stands before a turn: a new message, or a part of the last one if the role stays."""
    name = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    return F.when(first, name).when(role == before, F.lit(NEXT)).otherwise(F.concat(F.lit(END), name))


def _segments(turn: Column, i: Column, trained_role: str) -> Column:
    before = F.get(F.col("said"), i - 1)["role"]
    # the head of a block's first turn depends on the block before and is set when blocks are joined
    return F.array(
        _segment(F.when(i == 0, F.lit("")).otherwise(_head(turn["role"], before, F.lit(False)))),
        _segment(escape(turn["text"]), turn["role"] == trained_role))


def _joined(piece: Column, i: Column) -> Column:
    head = _head(piece["first"], F.get(F.col("pieces"), i - 1)["last"], i == 0)
    return F.concat(F.array(F.array(_segment(head))), piece["parts"])


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    def turns(message: Column) -> Column:
        head = F.substring_index(message, "\n", 1)
        texts = F.split(message.substr(F.length(head) + 2, F.length(message)), r"<\|im_next\|>", -1)
        return F.transform(texts, lambda said: F.struct(F.url_decode(head).alias("role"), unescape(said).alias("text")))

    messages = F.split(text, r"<\|im_start\|>", -1)
    bodies = F.transform(F.slice(messages, 2, F.greatest(F.size(messages) - 1, F.lit(0))), lambda m: m.substr(F.lit(1), F.length(m) - len(END)))
    return F.flatten(F.transform(bodies, turns))
