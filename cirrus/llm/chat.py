"""Chat formatting: conversations to training text with a loss mask.

A declarative template names the control strings, the order in which roles may take turns,
and the roles whose texts are learnt. A finite-state machine over the roles checks the
order while the turns become text segments, each with a flag that tells whether it counts
for the loss. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN = "begin"


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``start`` role ``middle`` text ``end``.

    All control strings begin with ``opening``, which escaping keeps out of roles and texts.
    ``turns`` gives, for each role and for the beginning, the roles that may follow.
    """

    opening: str = "<|"
    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    turns: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            BEGIN: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    learnt: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(self.opening) != 2 or not all(s.startswith(self.opening) for s in (self.start, self.middle, self.end)):
            raise ValueError("control strings must begin with the two characters of the opening")


def escape(text: Column, template: Template) -> Column:
    """Text in which no control string can begin.

    A backslash parts the characters of the opening, and doubles where the first of them
    is already followed by one, so :func:`unescape` restores every text.
    """
    first, second = template.opening
    doubled = F.replace(text, F.lit(first + "\\"), F.lit(first + "\\\\"))
    return F.replace(doubled, F.lit(template.opening), F.lit(first + "\\" + second))


def unescape(text: Column, template: Template) -> Column:
    """The text before :func:`escape`."""
    first = template.opening[0]
    return F.replace(text, F.lit(first + "\\"), F.lit(first))


def _follows(template: Template, before: Column, role: Column) -> Column:
    """State after a role: the role itself where it may follow the state before, else null for good."""
    allowed = [f"{a}\n{b}" for a, roles in template.turns.items() for b in roles]
    return F.when(F.concat(before, F.lit("\n"), role).isin(allowed), role)


def format_chats(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, in_order, segments)``, one row per conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; rows are taken by turn, null first,
    and rows with the same turn by role and text. Null roles and texts count as empty.
    ``segments`` is an array of ``(text, loss)`` whose texts add up to the formatted
    conversation; only texts of learnt roles carry loss. ``in_order`` tells whether the
    roles follow the template's order; conversations that break it are formatted all the same.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def written(t: Column) -> Column:
        opening = F.concat(F.lit(template.start), escape(t["role"], template), F.lit(template.middle))
        pieces = [(opening, F.lit(False)), (escape(t["text"], template), t["role"].isin(*template.learnt)), (F.lit(template.end), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in pieces])

    last = F.aggregate("turns", F.lit(BEGIN), lambda state, t: _follows(template, state, t["role"]))
    return grouped.select(
        "conv_id", last.isNotNull().alias("in_order"), F.flatten(F.transform("turns", written)).alias("segments")
    )


def formatted_text(segments: Column) -> Column:
    """The formatted conversation that segments add up to."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """Turns ``(role, text)`` read back from a formatted conversation."""
    pieces = F.split(formatted, "\\Q" + template.end + "\\E")

    def parsed(piece: Column) -> Column:
        role = F.substring_index(piece, template.middle, 1)
        text = F.substr(piece, F.length(role) + len(template.middle) + 1)
        role = F.substr(role, F.lit(len(template.start) + 1))
        return F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), parsed)


def learnt_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, in order and unescaped."""
    learnt = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learnt, lambda s: unescape(s["text"], template)), "")


def chat_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Formats conversations and digests what can be read back from the formatted text.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    in_order)``: the turns as role and text on a line each, and the text under the loss mask.
    """
    formatted = format_chats(conversations, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = formatted.withColumns(
        {"turns": read_turns(F.col("formatted"), template), "learnt": learnt_text(F.col("segments"), template)}
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
