"""Chat formatting as a relational job.

The turns of a conversation are collected as structs and sorted; neighbours
with the same role become one block; blocks are joined into one string in
which ``<|...|>`` marks delimit roles and texts. Control strings inside a text
get a backslash after their first character, so no text can fake a mark, and
the escape is undone when the string is read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
# What may follow the first character of a control string of common chat templates.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often lambdas inside refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """Sums of an array of integers up to each place.

    Every step of an aggregation copies the array it extends, so sums are taken
    in slices of about the square root of the length and then over the slices.
    """

    def sums(values: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(values, none, lambda acc, x: F.concat(acc, F.array(x + F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)))))

    def sliced(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        starts = F.filter(F.sequence(F.lit(0), F.size(values), F.greatest(width, F.lit(1))), lambda i: i < F.size(values))
        return F.transform(starts, lambda i: sums(F.slice(values, i + 1, width)))

    def shifted(slices: Column) -> Column:
        ends = sums(F.transform(slices, lambda s: F.element_at(s, -1)))
        return F.flatten(F.zip_with(slices, ends, lambda s, end: F.transform(s, lambda x: x + end - F.element_at(s, -1))))

    return once(once(numbers, sliced), shifted)


def format_chats(
    rows: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learn_role: str = "assistant",
) -> DataFrame:
    """One formatted string per conversation with the spans a model learns from.

    Returns conv_id, formatted and loss_spans, an array of (start, length) in
    code points, start counted from 1, one for each text of ``learn_role``.
    Null texts and roles are empty. Turns with the same number are ordered by
    role and text; repeated rows are repeated turns. Null ids form one
    conversation. A block of several turns keeps a mark between them.
    """
    turns = rows.select(
        F.col(f"`{conv_col}`").alias("conv_id"),
        F.struct(
            F.col(f"`{turn_col}`").alias("turn"),
            F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"),
            F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
        ).alias("turn"),
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        opens, closes = ~before.eqNullSafe(t["role"]), ~after.eqNullSafe(t["role"])
        return F.struct(
            F.when(opens, F.concat(F.lit(START), escape(t["role"]), F.lit(ROLE_END))).otherwise(NEXT).alias("head"),
            escape(t["text"]).alias("body"),
            F.when(closes, END).otherwise("").alias("tail"),
            (t["role"] == learn_role).alias("learn"),
        )

    def span(p: Column, end: Column) -> Column:
        length = F.char_length(p["body"])
        start = end - F.char_length(p["tail"]) - length + 1
        return F.when(p["learn"], F.struct(start.alias("start"), length.alias("length")))

    whole = lambda p: F.concat(p["head"], p["body"], p["tail"])
    pieces = chats.select("conv_id", F.transform("turns", piece).alias("pieces"))
    ends = running_sums(F.transform("pieces", lambda p: F.char_length(whole(p))))
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", whole), "").alias("formatted"),
        F.array_compact(F.zip_with("pieces", ends, span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted string."""
    blocks = once(F.split(formatted, r"<\|im_start\|>"), lambda found: F.slice(found, 2, F.size(found) - 1))

    def turns(parts: Column) -> Column:
        return F.transform(
            F.slice(parts, 2, F.size(parts) - 2),
            lambda text: F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(text).alias("text")),
        )

    parts = F.transform(blocks, lambda block: F.split(block, r"<\|im_sep\|>|<\|im_next\|>|<\|im_end\|>"))
    return F.flatten(F.transform(parts, turns))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped, in order, with nothing between.

    Texts are cut from a form with four bytes for each code point, in which a
    place is found without reading what stands before it. Each is cut with the
    character before it, since a byte order mark at the start would be lost.
    """

    def cut(wide: Column) -> Column:
        text = lambda s: F.decode(F.substring(wide, 4 * s["start"] - 7, 4 * s["length"] + 4), "UTF-32")
        return F.transform(loss_spans, lambda s: unescape(F.substring(text(s), F.lit(2), s["length"])))

    return F.array_join(once(F.encode(formatted, "UTF-32"), cut), "")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation and digest what is read back from the result."""
    read = format_chats(rows).select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        learnt_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
