"""Formatting conversations as training text with loss flags.

A template names, for each role, what stands before and after its text,
whether the model is trained on that text, and which roles may come next. A
machine whose state is the last role walks the turns and emits one segment
for each piece of markup and each text. Control strings of the template that
occur inside a text are escaped, so the output can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsmith.workers import ship_package

START = "start"


@dataclass(frozen=True)
class Turn:
    """How a role's turns are written, and the roles that they may follow."""

    before: str
    after: str
    loss: bool
    follows: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """Turns by role. ``other`` writes roles that are not named, with ``{role}`` in its opening."""

    turns: dict[str, Turn]
    other: Turn

    def turn(self, role: str) -> Turn:
        return self.turns.get(role, self.other)


TEMPLATE = Template(
    turns={
        "system": Turn("### System: ", " </turn>\n", False, (START,)),
        "user": Turn("### User: ", " </turn>\n", False, (START, "system", "assistant")),
        "assistant": Turn("### Assistant: ", " </turn>\n", True, ("user",)),
    },
    other=Turn("### Role {role}: ", " </turn>\n", False, ()),
)
#: Strings that mark turns: every opening starts with the first, and every closing holds the second.
OPEN, CLOSE = "###", "</turn>"
CONTROL = re.compile(rf"\\|{OPEN}|{CLOSE}")
ESCAPED = re.compile(rf"\\(\\|{OPEN}|{CLOSE}|:)")
SEGMENTS = "conv_id long, turn long, role string, segment string, loss boolean, in_order boolean"


def escape(text: str) -> str:
    """Put a backslash before each control string, and before each backslash."""
    return CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(lambda found: found[1], text)


def _turn_segments(role: str, text: str, template: Template) -> list[tuple[str, bool]]:
    turn = template.turn(role)
    # A colon ends the role in an opening, so one inside its name is escaped too.
    return [(turn.before.replace("{role}", escape(role).replace(":", "\\:")), False), (escape(text), turn.loss), (turn.after, False)]


def format_conversations(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Write each conversation's turns as segments of text with a loss flag.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by their
    number, equal ones by role and text, and those without a number first; a
    null role or text is empty. Turns without a ``conv_id`` belong to no known
    conversation and are left out. The segments of a conversation, one after another, are its training
    text. ``in_order`` is false for a turn whose role may not follow the one
    before it; such turns are written all the same. The rows of a conversation
    stay together and sorted, and are streamed, so a long conversation takes no
    more memory than a short one.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state = None, START
        for batch in batches:
            rows = []
            for conv_id, number, role, text in batch.itertuples(index=False, name=None):
                if conv_id != conversation:
                    conversation, state = conv_id, START
                in_order = state in template.turn(role).follows
                state = role
                number = None if pd.isna(number) else int(number)
                for segment, loss in _turn_segments(role, text, template):
                    rows.append((conv_id, number, role, segment, loss, in_order))
            out = pd.DataFrame(rows, columns=[field.split()[0] for field in SEGMENTS.split(", ")])
            yield out.astype({"turn": "Int64"})

    ship_package(turns.sparkSession)
    filled = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    together = filled.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return together.mapInPandas(write, SEGMENTS)


class _Reader:
    """Reads the formatted text of one conversation back, telling markup from text by what is escaped."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def read(self, segment: str, loss: bool) -> None:
        self.formatted_chars += len(segment)
        if segment.startswith(OPEN):
            self.n_turns += 1
            self.turns.update(_role_of(segment).encode() + b"\n")
        elif segment.strip() != CLOSE:
            text = unescape(segment)
            self.turns.update(text.encode() + b"\n")
            if loss:
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def _role_of(opening: str) -> str:
    for role, turn in TEMPLATE.turns.items():
        if opening == turn.before:
            return role
    before, after = TEMPLATE.other.before.split("{role}")
    return unescape(opening[len(before) : len(opening) - len(after)])


READ_BACK = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_conversations(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back, giving for each the digests of its turns and of its trained text.

    ``segments`` must come straight from ``format_conversations``, in its order.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in READ_BACK.split(", ")]
        reader = None
        for batch in batches:
            done = []
            for conv_id, segment, loss in batch.itertuples(index=False, name=None):
                if reader is None or conv_id != reader.conv_id:
                    if reader is not None:
                        done.append(reader.row())
                    reader = _Reader(conv_id)
                reader.read(segment, loss)
            if done:
                yield pd.DataFrame(done, columns=columns)
        if reader is not None:
            yield pd.DataFrame([reader.row()], columns=columns)

    ship_package(segments.sparkSession)
    return segments.select("conv_id", "segment", "loss").mapInPandas(read, READ_BACK)
