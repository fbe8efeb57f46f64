"""Format conversations for training, with a loss mask.

A template says how turns are marked, which role may follow which, and
whose words a model should learn.  Formatting a conversation gives text
segments, each with a loss flag; joined, they are the training text.  A
small state machine over the roles, whose state is the role of the last
turn, reports the first turn out of order.

Texts may contain the template's own control strings.  Every ``<|`` in a
text gets a backslash between its two characters (and one more where there
are some already), so a control string can only come from the template,
and taking one backslash out again gives the text back.

Defined results: turns are ordered by number, then role and text, NULL
first; repeated rows are repeated turns; NULL texts and roles are empty;
rows without a conversation id form one conversation; an empty table gives
an empty table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Turn markers, permitted successors of each role (``""``: the start), and roles to learn."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"),
        "tool": ("assistant", "tool")})
    learned: tuple[str, ...] = ("assistant",)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


#: Characters that would end a role name early, with their replacements; the escape itself comes first.
ROLE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def role_name(role: Column) -> Column:
    for plain, code in ROLE_ESCAPES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def role_of(name: Column) -> Column:
    for plain, code in reversed(ROLE_ESCAPES):
        name = F.replace(name, F.lit(code), F.lit(plain))
    return name


def first_misplaced(turns: Column, template: Template) -> Column:
    """Index of the first turn whose role may not follow the one before; NULL if all are in order."""
    allowed = [f"{before}\n{after}" for before, roles in template.follows.items() for after in roles]
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("wrong"))

    def step(seen: Column, turn: Column) -> Column:
        fits = F.concat(seen["state"], F.lit("\n"), turn["role"]).isin(allowed)
        return F.struct(turn["role"].alias("state"), (seen["at"] + 1).alias("at"),
                        F.coalesce(seen["wrong"], F.when(~fits, seen["at"])).alias("wrong"))

    return F.aggregate(turns, start, step, lambda seen: seen["wrong"])


def format_conversations(turns: DataFrame, template: Template = Template(), conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``segments`` (text, loss), ``formatted`` and ``misplaced_turn``."""
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.struct(F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
                 F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).alias("turn"))
    rows = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        header = F.concat(F.lit(template.start), role_name(t["role"]), F.lit("\n"))
        return F.array(segment(header, F.lit(False)), segment(escaped(t["text"]), t["role"].isin(list(template.learned))),
                       segment(F.lit(template.end), F.lit(False)))

    rows = rows.select("conversation", first_misplaced(F.col("turns"), template).alias("misplaced_turn"),
                       F.flatten(F.transform("turns", segments)).alias("segments"))
    return rows.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    parts = F.array_remove(F.split(formatted, re.escape(template.end).replace("\\\n", "\n")), "")

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(template.start) + 1))
        name = F.substring_index(body, "\n", 1)
        return F.struct(role_of(name).alias("role"), unescaped(F.substr(body, F.length(name) + 2)).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """What the formatted conversations hold, read back from them: turn and loss digests and sizes."""
    rows = format_conversations(turns, template)
    rows = rows.select(
        F.col("conversation").alias("conv_id"), "formatted", "misplaced_turn",
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
        .alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "misplaced_turn")
