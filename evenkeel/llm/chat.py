"""Format conversations as training text, with a loss flag on every segment.

A :class:`ChatTemplate` declares, per role, the marks that open and close a turn and whether the
model learns the turn's text, and which role may follow which. A finite-state machine over the
roles checks the order of turns; the text is emitted as segments, so that a trainer can mask the
loss per segment. Marks that occur inside a turn's own text are escaped reversibly:
:func:`read_back` returns the exact turns from the formatted text.

Everything is a Spark expression; a conversation is one row of output, so its turns meet in one
row and nothing larger than a conversation is ever gathered.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: State of the machine before the first turn.
START = "start"


@dataclass(frozen=True)
class Turn:
    """How the turns of one role are written: the marks around the text, and its loss flag."""

    open: str
    close: str
    learn: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks per role and the allowed order of roles.

    ``other`` writes roles that ``turns`` does not name: the role itself follows the opening
    mark and ends with ``role_end``. ``follows`` maps a state (``"start"`` or the role of the
    last turn) to the roles that may come next; ``final`` lists the states a conversation may
    end in.
    """

    turns: Mapping[str, Turn] = field(default_factory=lambda: {
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", learn=True),
    })
    other: Turn = Turn("[ROLE]", "[/ROLE]")
    role_end: str = "[:]"
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openers = {m[0] for m in self.marks}
        for mark in self.marks:
            if len(mark) < 2 or openers & set(mark[1:]) or "\\" in mark:
                raise ValueError(f"mark {mark!r} must be two characters or more, without a "
                                 "backslash, and hold no mark's first character further on")
            if any(m != mark and m.startswith(mark) for m in self.marks):
                raise ValueError(f"mark {mark!r} begins another mark")
        if len(set(self.marks)) != len(self.marks):
            raise ValueError("every mark of a template must be different")

    @property
    def marks(self) -> list[str]:
        own = [m for t in (*self.turns.values(), self.other) for m in (t.open, t.close)]
        return [*own, self.role_end]

    @property
    def _openers(self) -> str:
        return "[" + "".join(sorted({re.escape(m[0]) for m in self.marks})) + "]"

    @property
    def _rests(self) -> str:
        return "|".join(re.escape(m[1:]) for m in self.marks)

    def escape(self, text: Column) -> Column:
        """``text`` with a backslash put into every mark, after its first character. A mark that
        already holds backslashes there gets one more, so the change can be undone."""
        pattern = rf"({self._openers})(?=\\*(?:{self._rests}))"
        return F.regexp_replace(text, F.lit(pattern), F.lit(r"$1\\"))

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        pattern = rf"({self._openers})\\(?=\\*(?:{self._rests}))"
        return F.regexp_replace(text, F.lit(pattern), F.lit("$1"))


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate | None = None,
    *,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``segments`` (text and loss flag, in order), ``valid``
    and ``first_bad_turn`` (position of the first turn out of order, from 1; NULL when the order
    is right or only the end is missing).

    Turns are taken in the order of ``turn_col`` (NULL first), ties by role and text. A NULL
    text or role is written as an empty one; rows with a NULL conversation id form one
    conversation. Conversations out of order are formatted all the same and only flagged.
    Repeated rows are repeated turns. Other columns are ignored; an empty table gives no rows.
    """
    template = template or ChatTemplate()
    rows = messages.select(
        F.col(conv_col).alias("conv_id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col), F.lit("")).alias("role"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        ).alias("message"),
    )
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("turns"))
    walked = _walk(F.col("turns"), template)
    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        walked.alias("walked"),
    ).select(
        "conv_id",
        "segments",
        (F.col("walked.bad").isNull() & F.col("walked.state").isin(*template.final)).alias("valid"),
        F.col("walked.bad").alias("first_bad_turn"),
    )


def _walk(turns: Column, template: ChatTemplate) -> Column:
    """Run the machine over the roles: the last state, turns seen and the first bad turn."""
    allowed = F.array(*[
        F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles
    ])
    start = F.struct(
        F.lit(START).alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("bad")
    )

    def step(at: Column, turn: Column) -> Column:
        fits = F.array_contains(allowed, F.concat(at["state"], F.lit("\n"), turn["role"]))
        here = at["seen"] + F.lit(1)
        return F.struct(
            turn["role"].alias("state"),
            here.alias("seen"),
            F.coalesce(at["bad"], F.when(~fits, here)).alias("bad"),
        )

    return F.aggregate(turns, start, step)


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """The three segments of a turn: opening mark, text, closing mark."""

    def three(opening: Column, marks: Turn) -> Column:
        def part(text: Column, loss: bool) -> Column:
            return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

        return F.array(
            part(opening, False),
            part(template.escape(turn["text"]), marks.learn),
            part(F.lit(marks.close), False),
        )

    named = F.concat(
        F.lit(template.other.open), template.escape(turn["role"]), F.lit(template.role_end)
    )
    out = three(named, template.other)
    for role, marks in template.turns.items():
        out = F.when(turn["role"] == role, three(F.lit(marks.open), marks)).otherwise(out)
    return out


def formatted_text(segments: Column) -> Column:
    """The training text: all segments joined."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """The texts under the loss mask, unescaped, with nothing between them."""
    template = template or ChatTemplate()
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: template.unescape(s["text"])), "")


def read_back(text: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (``role`` and ``text``) that a formatted text holds, in order."""
    template = template or ChatTemplate()
    opens = [t.open for t in (*template.turns.values(), template.other)]
    ahead = "(?=" + "|".join(re.escape(o) for o in opens) + ")"
    pieces = F.filter(F.split(text, ahead), lambda p: p != "")

    def inner(piece: Column, marks: Turn) -> Column:
        return F.substr(
            piece,
            F.lit(len(marks.open) + 1),
            F.length(piece) - F.lit(len(marks.open) + len(marks.close)),
        )

    def turn(role: Column, body: Column) -> Column:
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(body).alias("text")
        )

    def parse(piece: Column) -> Column:
        body = inner(piece, template.other)
        cut = F.instr(body, template.role_end)
        out = turn(
            F.substr(body, F.lit(1), cut - F.lit(1)),
            F.substr(body, cut + F.lit(len(template.role_end)), F.length(body)),
        )
        for role, marks in template.turns.items():
            out = F.when(
                F.startswith(piece, F.lit(marks.open)), turn(F.lit(role), inner(piece, marks))
            ).otherwise(out)
        return out

    return F.transform(pieces, parse)
