"""Conversations as training text, with the span of every turn and a loss mask.

A chat template is a black box: a function from messages to one text. To find
out where a turn lies, successive prefixes of a conversation are rendered and
consecutive outputs compared; what was added belongs to the new turn. Two
renderings that differ in a single probe character show where the turn's own
text begins and ends. A template that changes what it wrote before is detected,
because its output no longer starts with the one before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]  # role, text
Template = Callable[[list[Message]], str]

# Strings that chat models read as control tokens; the first character of one found in a text is escaped.
_CONTROL = re.compile(r"\\|<(?=\||/?s>)|\[(?=/?INST\])")
_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b"}
_ORIGINALS = {escaped: original for original, escaped in _ESCAPES.items()}

# Turns kept as context for templates that only append.
CONTEXT_TURNS = 16


def escape(text: str) -> str:
    """The text without control strings; ``unescape`` restores it."""
    return _CONTROL.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda m: _ORIGINALS[m[0]], text)


def marked_template(messages: list[Message]) -> str:
    """Each turn as ``<|role|>``, its text on the next line, and ``<|end|>``."""
    return "".join(f"<|{escape(role)}|>\n{escape(text)}<|end|>\n" for role, text in messages)


# Declares that a turn's output depends on no other turn, so old turns need not be rendered again.
marked_template.append_only = True


def read_marked_role(header: str) -> str:
    """The role in what ``marked_template`` puts before a turn's text."""
    return unescape(header[2:-3])


class Turn(NamedTuple):
    formatted: str
    text_start: int | None
    text_end: int | None
    rewrites: bool


class IncrementalRenderer:
    """Renders a conversation turn by turn through a black-box template.

    Old turns are forgotten only if the template has a true attribute
    ``append_only``; any other may still rewrite them, so it always gets the
    whole conversation.
    """

    def __init__(self, template: Template):
        self._template, self._messages, self._before = template, [], ""

    def add(self, role: str, text: str) -> Turn:
        """What the turn adds to the output, and the span of its text in that.

        If the template rewrites earlier output, the whole new output is
        returned without a span.
        """
        history, before = self._messages, self._before
        self._messages, output = [*history, (role, text)], self._template([*history, (role, text)])
        self._before = output
        if not output.startswith(before):
            return Turn(output, None, None, True)
        probes = [self._template([*history, (role, probe)]) for probe in "xy"]
        start = len(os.path.commonprefix(probes))
        after = len(probes[0]) - start - 1
        turn = Turn(output[len(before) :], start - len(before), len(output) - after - len(before), False)
        if getattr(self._template, "append_only", False) and len(self._messages) >= 2 * CONTEXT_TURNS:
            self._forget(turn.formatted)
        return turn

    def _forget(self, latest: str) -> None:
        """Drop old turns if the latest one comes out the same without them, so that long conversations stay cheap."""
        recent = self._messages[-CONTEXT_TURNS:]
        before, output = self._template(recent[:-1]), self._template(recent)
        if output == before + latest:
            self._messages, self._before = recent, output


def format_conversations(turns: DataFrame, template: Template = marked_template) -> DataFrame:
    """One row per turn: ``conv_id, turn, role, formatted, text_start, text_end, in_loss, rewrites``.

    ``turns`` has ``conv_id, turn, role, text``. The ``formatted`` parts of a
    conversation, joined by turn, are its training text; ``in_loss`` marks
    assistant turns, whose text span counts in the loss. Null roles and texts
    are empty; turns with equal numbers follow each other by role and text.
    Rows come sorted within partitions, and each conversation lies in one. It
    is streamed, so with an append-only template its length does not matter for
    memory.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer = object(), None
        for batch in batches:
            made = []
            for conversation, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
                if conversation != current:
                    current, renderer = conversation, IncrementalRenderer(template)
                made.append(renderer.add(role, text))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*made), (pa.string(), pa.int64(), pa.int64(), pa.bool_()))]
            if made:
                in_loss = pa.array([role == "assistant" for role in batch.column("role").to_pylist()])
                kept = [batch.column(c) for c in ("conv_id", "turn", "role")]
                names = ["conv_id", "turn", "role", *Turn._fields, "in_loss"]
                yield pa.RecordBatch.from_arrays([*kept, *columns, in_loss], names=names)

    empty = lambda c: F.coalesce(turns[c], F.lit("")).alias(c)
    rows = turns.select(turns["conv_id"].cast("bigint").alias("conv_id"), turns["turn"].cast("bigint").alias("turn"), empty("role"), empty("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        render,
        "conv_id bigint, turn bigint, role string, formatted string, text_start bigint, text_end bigint, "
        "rewrites boolean, in_loss boolean",
    )
