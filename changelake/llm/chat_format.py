r"""Chat rows formatted as training strings with a loss mask, in Spark expressions only.

``format_chats`` sorts the turns of each conversation, merges neighbouring turns of one role into a
block and renders

    <|turn|>ROLE<|says|>TEXT<|also|>TEXT<|end|>

Control strings that occur inside a role or text get a backslash after their first character, which
``read_chats`` takes away again, so that every text comes back exactly.

Defined results: a null role or text counts as empty; a null turn sorts first; ties on the turn sort
by role, then text; repeated rows are turns of their own; a null conversation id is a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, ALSO, END = "<|turn|>", "<|says|>", "<|also|>", "<|end|>"

# What a tokenizer may read as a control string: "<|", <s>, </s>, [INST] and [/INST], with any
# number of backslashes after the first character.
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def format_chats(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``pieces``.

    ``pieces`` cuts ``formatted`` into consecutive strings, each with the flag ``loss``: true for the
    texts of ``trained_role``, which are what a model is trained to produce.
    """
    col = lambda name: F.col(f"`{name}`")
    said = turns.select(
        col(conversation).alias("conversation"),
        F.struct(
            col(turn).alias("turn"),
            escape(F.coalesce(col(role), F.lit(""))).alias("role"),
            escape(F.coalesce(col(text), F.lit(""))).alias("text"),
        ).alias("said"),
    )
    chats = said.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("piece"), loss.alias("loss"))

    def render(x: Column, i: Column) -> Column:
        before, after = F.get("said", i - 1), F.get("said", i + 1)
        opens = ~before["role"].eqNullSafe(x["role"])
        closes = ~after["role"].eqNullSafe(x["role"])
        return F.array(
            piece(F.when(opens, F.concat(F.lit(TURN), x["role"], F.lit(SAYS))).otherwise(F.lit(ALSO)), F.lit(False)),
            piece(x["text"], x["role"] == F.lit(trained_role)),
            piece(F.when(closes, F.lit(END)).otherwise(F.lit("")), F.lit(False)),
        )

    pieces = chats.select("conversation", F.flatten(F.transform("said", render)).alias("pieces"))
    return pieces.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.col("pieces.piece"), "").alias("formatted"),
        "pieces",
    )


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), as they were before."""
    blocks = F.split(formatted, r"<\|turn\|>")

    def turns_of(block: Column) -> Column:
        head = F.split(block, r"<\|says\|>")
        texts = F.split(F.regexp_replace(head[1], r"<\|end\|>$", ""), r"<\|also\|>")
        return F.transform(texts, lambda t: F.struct(unescape(head[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns_of))


def chat_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the output of ``format_chats``.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_chars`` and
    ``loss_sha256`` the unescaped text under the loss mask.
    """
    trained = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["piece"]))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(
        F.col(f"`{conversation}`"),
        read_chats(F.col("formatted")).alias("turns"),
        F.array_join(trained, "").alias("loss_text"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        F.col(f"`{conversation}`"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
