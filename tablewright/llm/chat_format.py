"""Chat formatting: records of different layouts become turns, and turns become marked text.

The nested field paths that a record fills are hashed to a fingerprint, which selects the declared
mapping of that layout to (role, text) turns.  All steps are native column expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, BREAK, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Strings that chat templates use for control: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
# One backslash more than the text has goes behind the first character, so removing one restores it.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_CONTROL, _ESCAPED = rf"([<\[])(\\*){_REST}", rf"([<\[])\\(\\*){_REST}"


@dataclass(frozen=True)
class Layout:
    """``paths`` are the fields that a record of this layout fills; ``turns`` maps them."""

    name: str
    paths: tuple[str, ...]
    turns: Callable[[], Column]


def _turn(role: Column | str, text: Column | str) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    text = F.col(text) if isinstance(text, str) else text
    return F.struct(
        F.coalesce(role.cast("string"), F.lit("")).alias("role"),
        F.coalesce(text.cast("string"), F.lit("")).alias("text"),
    )


LAYOUTS = (
    Layout(
        "messages",
        ("messages[].content", "messages[].role"),
        lambda: F.transform("messages", lambda m: _turn(m["role"], m["content"])),
    ),
    Layout(
        "exchange",
        ("conversations[].from", "conversations[].value"),
        lambda: F.transform(
            "conversations",
            lambda m: _turn(
                F.when(m["from"] == "human", "user").when(m["from"] == "gpt", "assistant").otherwise(m["from"]),
                m["value"],
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        lambda: F.array(_turn("user", "instruction"), _turn("assistant", "output")),
    ),
    Layout(
        "instruction with input",
        ("input", "instruction", "output"),
        lambda: F.array(
            _turn("user", F.concat_ws("\n\n", "instruction", "input")),
            _turn("assistant", "output"),
        ),
    ),
    Layout(
        "prompt",
        ("completion", "prompt"),
        lambda: F.array(_turn("user", "prompt"), _turn("assistant", "completion")),
    ),
)


def fingerprint(paths: tuple[str, ...] | list[str]) -> str:
    """The hash that stands for a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(schema: DataType, prefix: str = "") -> list[str]:
    """The paths of all plain fields of a schema; ``[]`` marks the elements of an array."""
    if isinstance(schema, StructType):
        dot = f"{prefix}." if prefix else ""
        return [p for f in schema.fields for p in field_paths(f.dataType, dot + f.name)]
    if isinstance(schema, ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return [prefix]


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of each record as an array of (``role``, ``text``).

    A record fills a path if the top-level column is not NULL.  Columns that no layout names play no
    part.  A record that fits no layout has NULL turns; NULL roles and texts inside turns are empty.
    """
    present = set(field_paths(records.schema))
    usable = [x for x in layouts if present.issuperset(x.paths)]
    known = sorted({p for x in usable for p in x.paths})
    if not known:
        return F.lit(None).cast("array<struct<role:string,text:string>>")

    def top(path: str) -> Column:
        return F.col(f"`{path.split('[]')[0].split('.')[0]}`")

    filled = F.sha2(F.concat_ws("\n", *[F.when(top(p).isNotNull(), F.lit(p)) for p in known]), 256)
    choice = F.when(F.lit(False), F.lit(None))
    for x in usable:
        choice = choice.when(filled == fingerprint(x.paths), x.turns())
    return choice


def messages_of_rows(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``messages`` from a table with one row per ``turn`` (``role``, ``text``).

    Rows without a turn number come last; equal numbers are ordered by role and text.
    """
    message = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", F.col("text").alias("content"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))


def escape(text: Column) -> Column:
    """``text`` without working control strings; ``unescape`` restores it."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def format_chats(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``conv_id``, ``formatted`` text and ``loss_spans`` of each record that fits a layout.

    Every turn is ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line feed, with control strings
    inside roles and texts escaped.  ``loss_spans`` lists the places of the assistant texts as
    (``start``, ``length``) in code points: what a model is trained to write.  Records that fit no
    layout are left out.  An empty table gives an empty result.
    """
    turns = records.select(F.col(id_column).alias("conv_id"), canonical_turns(records).alias("turns")).where(
        "turns is not null"
    )
    parts = turns.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                F.concat(F.lit(START), escape(t["role"]), F.lit(BREAK)).alias("head"),
                escape(t["text"]).alias("text"),
                (t["role"] == "assistant").alias("learn"),
            ),
        ).alias("parts"),
    )
    tail = END + "\n"
    none = F.array().cast("array<struct<start:int,length:int>>")

    def add(state: Column, p: Column) -> Column:
        start, length = state["at"] + F.length(p["head"]), F.length(p["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(
            (start + length + len(tail)).alias("at"),
            F.when(p["learn"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(tail))), "").alias("formatted"),
        F.aggregate(
            "parts", F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"]
        ).alias("loss_spans"),
    )


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted chat, as ``canonical_turns`` gave them."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(p, BREAK, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, BREAK, -1), END, 1)).alias("text"),
        ),
    )


def chat_digest(formatted: DataFrame) -> DataFrame:
    """Check sums of formatted chats, all read back from ``formatted`` and ``loss_spans``.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss spans, joined without a gap.
    """
    learned = F.array_join(
        F.transform(
            "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
        ),
        "",
    )
    return formatted.select(
        "conv_id", parse_chat(F.col("formatted")).alias("turns"), learned.alias("learned"), "formatted"
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
        ).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def chats_of_rows(rows: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn and return their check sums."""
    return chat_digest(format_chats(messages_of_rows(rows)))
