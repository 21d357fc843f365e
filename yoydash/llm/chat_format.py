"""Format conversations as training text with a loss mask.

A template names the control strings, the roles whose text is learned, and the
turn order as a finite-state machine over roles. Formatting walks the machine
over a conversation's turns and emits segments, each with a loss flag. Control
strings inside a text are escaped, so the output can always be read back.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"
ESCAPE = "\\"


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``opening`` role ``speaks`` text ``closing``.

    ``order`` maps a state to the roles that may follow; a role is the state
    after its turn. ``learned`` roles carry loss on their text.
    """

    opening: str = "<turn>"
    speaks: str = "<says>"
    closing: str = "</turn>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = dataclasses.field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def _controls(self) -> str:
        return "|".join(re.escape(s) for s in (self.opening, self.speaks, self.closing))

    def escape(self, text: str) -> str:
        return re.sub(rf"{re.escape(ESCAPE)}|{self._controls()}", lambda m: ESCAPE + m[0], text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"{re.escape(ESCAPE)}(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, turns: list[tuple[str, str]]) -> list[tuple[str, bool]]:
        """Text segments and whether each carries loss."""
        out = []
        for role, text in turns:
            out += [(self.opening + self.escape(role) + self.speaks, False),
                    (self.escape(text), role in self.learned), (self.closing, False)]
        return out

    def first_misplaced(self, roles: list[str]) -> int | None:
        """Index of the first turn that the order does not allow, if any."""
        state = START
        for i, role in enumerate(roles):
            if role not in self.order.get(state, ()):
                return i
            state = role
        return None

    def read_back(self, formatted: str) -> list[tuple[str, str]]:
        """The turns that a formatted conversation holds."""
        parts, start = [], 0
        for mark in re.finditer(rf"{re.escape(ESCAPE)}.|{self._controls()}", formatted, re.DOTALL):
            if mark[0][0] == ESCAPE:
                continue
            if mark[0] != self.opening:
                parts.append(self.unescape(formatted[start:mark.start()]))
            start = mark.end()
        return list(zip(parts[::2], parts[1::2]))


FORMATTED = "conv_id long, segments array<struct<text: string, loss: boolean>>, misplaced_turn int"


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: its segments and the index of the first turn out of order (null: none).

    Conversations out of order are formatted as they are, for the caller to
    keep or drop. Null roles and texts are empty, null turn numbers come first,
    and equal turn numbers are ordered by role and text. Repeated rows are
    repeated turns. Other columns play no part; no rows give no rows.
    """
    whole = (turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                              F.coalesce("text", F.lit("")).alias("text")).alias("said"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
        for batch in batches:
            said = [[(t["role"], t["text"]) for t in turns] for turns in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([[{"text": s, "loss": b} for s, b in template.segments(turns)] for turns in said], kind),
                pa.array([template.first_misplaced([role for role, _ in turns]) for turns in said], pa.int32())],
                names=["conv_id", "segments", "misplaced_turn"])

    return whole.mapInArrow(write, FORMATTED)


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, misplaced_turn int")


def formatted_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Check sums of formatted conversations, read back from the output alone.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` and ``loss_chars`` the unescaped text that carries loss.
    """
    from hashlib import sha256

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32()]
        names = [field.split()[0] for field in SUMMARY.split(", ")]
        for batch in batches:
            rows = []
            for conv_id, segments, misplaced in zip(*(c.to_pylist() for c in batch.columns)):
                output = "".join(s["text"] for s in segments)
                turns = template.read_back(output)
                learned = "".join(template.unescape(s["text"]) for s in segments if s["loss"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((conv_id, len(turns), sha256(said.encode()).hexdigest(), len(learned),
                             sha256(learned.encode()).hexdigest(), len(output), misplaced))
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return formatted.mapInArrow(read, SUMMARY)
