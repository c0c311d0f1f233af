"""Chat formatting from a declarative template, with a loss mask.

A finite-state machine walks over the turns of a conversation. It says which roles may follow
which, and the template says what stands around each role's text and whether a model is trained
on it. Control strings inside texts are escaped, so the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_END = "end"


@dataclass(frozen=True)
class Turn:
    """What stands before and after a role's text, and whether the text counts for the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Turns by role, the roles that may follow each state, and how other roles are written."""

    turns: dict[str, Turn]
    follows: dict[str, tuple[str, ...]]
    named_opening: str = "[ROLE]"
    named_middle: str = "[/ROLE]"
    named_closing: str = "[/TURN]"
    controls: re.Pattern = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        marks = {self.named_opening, self.named_middle, self.named_closing}
        marks |= {m for t in self.turns.values() for m in (t.opening, t.closing)}
        longest = "|".join(re.escape(m) for m in sorted(marks, key=len, reverse=True))
        object.__setattr__(self, "controls", re.compile(longest))

    def escape(self, text: str) -> str:
        """Put a backslash into every control string, and double the backslashes of the text."""
        return self.controls.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


INSTRUCT = Template(
    turns={
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", _END)},
)

_KEYS = ["conv_id", "position"]
SEGMENTS = "conv_id long, position long, part int, text string, loss boolean, valid boolean"


def format_turns(conversations: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Write conversations as segments whose texts, joined in order, are the training text.

    ``conversations`` needs conv_id (long), turn, role and text; other columns are ignored. Turns
    are taken by turn number, then role and text, nulls first, so repeated rows are repeated
    turns. A null text is empty. A role that the template does not know, or null, is written with
    its name. Turns without a conv_id form one conversation. Returns conv_id, position (turn from
    0), part (0 opening, 1 text, 2 closing), text, loss and valid: whether the machine allows the
    role there. Nothing is dropped. Rows of a conversation stay together and in order in one
    partition and are streamed, so its length is not bounded by memory.
    """
    rows = conversations.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, position = object(), "", 0
        for batch in batches:
            out = []
            for conv_id, role, text in zip(_ids(batch.conv_id), batch.role, batch.text, strict=True):
                if conv_id != current:
                    current, state, position = conv_id, "", 0
                valid = role in template.follows.get(state, ())
                turn = template.turns.get(role)
                if turn is None:
                    name = template.escape(role or "")
                    turn = Turn(template.named_opening + name + template.named_middle, template.named_closing)
                for part, segment in enumerate((turn.opening, template.escape(text), turn.closing)):
                    out.append((conv_id, position, part, segment, turn.loss and part == 1, valid))
                state, position = role or "", position + 1
            yield _frame(out, ["conv_id", "position", "part", "text", "loss", "valid"])

    return rows.mapInPandas(run, SEGMENTS)


def _ids(column: pd.Series) -> list[int | None]:
    return [None if pd.isna(x) else int(x) for x in column]


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"conv_id": "Int64"})


class _Reader:
    """Digests of one conversation, gathered from its formatted segments."""

    def __init__(self, template: Template) -> None:
        self.roles = {t.opening: role for role, t in template.turns.items()}
        self.template, self.turns, self.formatted, self.loss_chars = template, 0, 0, 0
        self.all, self.loss, self.valid, self.role = hashlib.sha256(), hashlib.sha256(), True, ""

    def add(self, part: int, text: str, loss: bool, valid: bool) -> None:
        self.formatted += len(text)
        self.valid &= valid
        if part == 0:
            self.turns += 1
            named = text[len(self.template.named_opening) : -len(self.template.named_middle)]
            self.role = self.roles.get(text) or unescape(named)
            self.all.update(f"{self.role}\n".encode())
        elif part == 1:
            plain = unescape(text)
            self.all.update(f"{plain}\n".encode())
            if loss:
                self.loss.update(plain.encode())
                self.loss_chars += len(plain)

    def row(self, conv_id: int | None) -> tuple:
        complete = self.valid and _END in self.template.follows.get(self.role, ())
        return (conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted, complete)


def conversation_digests(segments: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Read formatted segments back and describe each conversation.

    ``segments`` is what ``format_turns`` returns, not shuffled since. Returns conv_id, n_turns,
    turns_sha256 (over role, line feed, text, line feed of each turn), loss_chars and loss_sha256
    (all text under the loss mask, unescaped), formatted_chars, and valid: whether the turn order
    is allowed and the conversation ends where it may.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: int | None = None
        reader = None
        for batch in batches:
            out = []
            for conv_id, position, part, text, loss, valid in zip(_ids(batch.conv_id), batch.position, batch.part, batch.text, batch.loss, batch.valid, strict=True):
                if position == 0 and part == 0:
                    if reader:
                        out.append(reader.row(current))
                    current, reader = conv_id, _Reader(template)
                reader.add(part, text, loss, valid)
            yield _frame(out, names)
        if reader:
            yield _frame([reader.row(current)], names)

    return segments.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean")
