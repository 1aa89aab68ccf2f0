"""Conversations as training text, with the parts that count for the loss marked.

A template declares how each role's turns are marked and which roles the model
learns to say. A state machine over the roles checks the turn order. Texts that
happen to contain a mark are escaped, so the output can always be read back.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    role: str
    opens: str
    closes: str
    loss: bool


class Template(NamedTuple):
    """Marks per role, and the role that each state accepts next.

    Roles without marks of their own are named between ``named`` and closed by
    ``end``. A mark begins with ``<`` or ``[`` and has neither inside, so no
    mark can arise where a text meets one.
    """

    turns: tuple[Turn, ...]
    follows: dict[str, tuple[str, ...]]
    named: tuple[str, str] = ("<role>", "</role>")
    end: str = "<end>"

    def marks(self) -> list[str]:
        return [*self.named, self.end, *(m for t in self.turns for m in (t.opens, t.closes))]


INSTRUCTIONS = Template(
    turns=(
        Turn("system", "<sys>", "</sys>", loss=False),
        Turn("user", "[INST]", "[/INST]", loss=False),
        Turn("assistant", "<s>", "</s>", loss=True),
    ),
    follows={
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
)


def _rest_of_marks(template: Template, slashes: str) -> str:
    """Pattern for the first character of a mark, followed by backslashes and its rest."""
    firsts = sorted({m[0] for m in template.marks()})
    rests = {c: "|".join(re.escape(m[1:]) for m in template.marks() if m[0] == c) for c in firsts}
    return "|".join(rf"(?<=\{c}){slashes}(?=\\*(?:{rest}))" for c, rest in rests.items())


def escape(text: Column, template: Template) -> Column:
    """Put one backslash more after the first character of every mark in a text."""
    return F.regexp_replace(text, _rest_of_marks(template, ""), r"\\")


def unescape(text: Column, template: Template) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _rest_of_marks(template, r"\\"), "")


def _by_role(role: Column, template: Template, value, other: Column) -> Column:
    chosen = other
    for turn in reversed(template.turns):
        chosen = F.when(role == turn.role, F.lit(value(turn))).otherwise(chosen)
    return chosen


def format_conversations(messages: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conv_id: valid, and segments of text with their loss flag.

    ``messages`` has conv_id, turn, role and text. Turns are ordered by number,
    then role and text; a null number comes first, and repeated rows are all
    kept. A null role or text counts as empty. ``valid`` says whether the roles
    follow the template's order; other conversations are formatted as well.
    Joined, the segments are the training text, whose only counted parts are
    those flagged. Other columns are not read; no rows give no rows.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = escape(F.coalesce(F.col("text").cast("string"), F.lit("")), template)
    named = F.concat(F.lit(template.named[0]), escape(role, template), F.lit(template.named[1]))
    turns = (
        messages.select("conv_id", "turn", role.alias("role"), text.alias("text"), named.alias("named"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "named"))).alias("turns"))
    )

    def segments(turn: Column) -> Column:
        parts = (
            (_by_role(turn["role"], template, lambda t: t.opens, turn["named"]), F.lit(False)),
            (turn["text"], _by_role(turn["role"], template, lambda t: t.loss, F.lit(False))),
            (_by_role(turn["role"], template, lambda t: t.closes, F.lit(template.end)), F.lit(False)),
        )
        return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts])

    steps = [F.lit(x) for state, roles in template.follows.items() for r in roles for x in (f"{state}>{r}", r)]
    state = F.aggregate(
        "turns",
        F.lit("start"),
        lambda state, turn: F.coalesce(
            F.element_at(F.create_map(*steps), F.concat(state, F.lit(">"), turn["role"])), F.lit("out of order")
        ),
    )
    return turns.select(
        "conv_id",
        (state != "out of order").alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def read_conversations(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Read segments back: conv_id, valid, formatted, turns (role, text), loss_text."""
    closes = "|".join(re.escape(m) for m in [template.end, *(t.closes for t in template.turns)])
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    counted = F.filter("segments", lambda s: s["loss"])
    opening, naming = template.named

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece.substr(F.lit(len(opening) + 1), F.length(piece)), naming, 1)
        text = F.substring_index(piece, naming, -1)
        role = unescape(role, template)
        for t in template.turns:
            own = piece.startswith(t.opens)
            role = F.when(own, F.lit(t.role)).otherwise(role)
            text = F.when(own, piece.substr(F.lit(len(t.opens) + 1), F.length(piece))).otherwise(text)
        return F.struct(role.alias("role"), unescape(text, template).alias("text"))

    pieces = F.split("formatted", closes)
    return formatted.select(
        "conv_id",
        "valid",
        whole.alias("formatted"),
        F.array_join(F.transform(counted, lambda s: unescape(s["text"], template)), "").alias("loss_text"),
    ).select(
        "conv_id",
        "valid",
        "formatted",
        F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn).alias("turns"),
        "loss_text",
    )


def conversation_digests(messages: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Counts and digests of every formatted conversation, taken from the text read back."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(format_conversations(messages, template), template).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
