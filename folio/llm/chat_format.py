r"""Chat formatting: conversations as single training texts, with a loss mask.

The template opens each turn with its role and closes it with an end mark:

    <|im_start|>user
    How are you?<|im_end|>
    <|im_start|>assistant
    Fine.<|im_next|>And you?<|im_end|>

Neighbouring turns of one role are merged into one, its parts held apart by
``<|im_next|>``.  A control string inside a text cannot pass for one of the
template: wherever ``<`` and ``|`` meet, also with backslashes between them,
one more backslash is put in, and reading takes it out again.

Everything here is made of Spark expressions.  A conversation becomes one
string, so its turns have to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|im_line|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"))


def format_chats(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """``(conv_id, text, mask)``: one row per conversation, from rows of (conv_id, turn, role, text).

    ``mask`` has an entry for each turn with the code points that come
    ``before`` its trained text, of the ``trained`` text and ``after`` it; only
    texts of ``trained_role`` are trained, without the marks around them.

    Turns are ordered by ``turn`` (null first), then role and text, so ties give
    one result; repeated rows are turns of their own.  A null role or text counts
    as an empty one; rows without ``conv_id`` form one conversation.
    """
    turn = F.struct(
        F.col("turn"),
        F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE)).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def part(t: Column, i: Column) -> Column:
        """A turn's opening, text and close, given the turns beside it."""
        role = t["role"]
        merged = (i > 0) & (F.get("turns", i - 1)["role"] == role)
        follows = F.coalesce(F.get("turns", i + 1)["role"] == role, F.lit(False))
        return F.struct(
            F.when(merged, F.lit(NEXT)).otherwise(F.concat(F.lit(START), role, F.lit("\n"))).alias("open"),
            t["text"].alias("text"),
            F.when(follows, F.lit("")).otherwise(F.lit(END)).alias("close"),
            (role == trained_role).alias("trained"),
        )

    def lengths(p: Column) -> Column:
        size = F.length(p["text"])
        return F.struct(
            (F.length(p["open"]) + F.when(p["trained"], 0).otherwise(size)).alias("before"),
            F.when(p["trained"], size).otherwise(0).alias("trained"),
            F.length(p["close"]).alias("after"),
        )

    parts = chats.select("conv_id", F.transform("turns", part).alias("parts"))
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["open"], p["text"], p["close"])), "")
    return parts.select("conv_id", whole.alias("text"), F.transform("parts", lengths).alias("mask"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), merged ones apart again."""

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(head, F.lit(LINE), F.lit("\n")))
        body = F.substring(block, F.length(head) + 2, F.length(block) - F.length(head) - 1 - len(END))
        return F.transform(_split(body, NEXT), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = _split(text, START)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks) - 1), turns))


def trained_texts(text: Column, mask: Column) -> Column:
    """The texts under the loss mask, unescaped: an array with one item per turn, empty where nothing is trained."""
    marks = f"(?={START}|{NEXT})".replace("<|", r"<\|").replace("|>", r"\|>")
    return F.zip_with(F.split(text, marks), mask, lambda t, m: unescape(F.substring(t, m["before"] + 1, m["trained"])))


def chat_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its turns and its trained text, read back from the formatted text, as sizes and digests."""
    chats = format_chats(turns).select(
        "conv_id",
        read_turns(F.col("text")).alias("turns"),
        F.array_join(trained_texts(F.col("text"), F.col("mask")), "").alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
