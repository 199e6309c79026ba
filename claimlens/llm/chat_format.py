"""Conversations as training texts, with a mask of what to learn.

A chat template is a black box from a list of turns to one text. Rendering the
turns one more at a time and comparing each output with the one before shows
which part each turn added, so the mask needs no knowledge of the template's marks.
An output that doesn't begin with the one before reveals a template that rewrites
earlier turns; such a text has no turn-by-turn mask.

Conversations are streamed in order of their turns, ``SECTION`` at a time, so a very
long one needs no more memory than others and its cost grows with its length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Turns rendered together; those after them follow behind the last one of them.
SECTION = 16
LEARNT_ROLES = ("assistant",)
# Stands in for a turn's text to see where the template puts it; digits survive changes of letter case.
PROBE = "1029384756"

Template = Callable[[list[dict[str, str]]], str]

_START, _END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Puts one more backslash between ``<`` and ``|``, so that no control string is left in a text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: list[dict[str, str]]) -> str:
    """The default template: each turn between marks, behind a line with its role."""
    return "".join(
        f"{_START}{escape(turn['role'].replace('%', '%25').replace('\n', '%0A'))}\n{escape(turn['text'])}{_END}\n" for turn in turns
    )


def read_turn(head: str, body: str) -> tuple[str, str]:
    """Role and text of a turn that ``marked_turns`` wrote: ``body`` is its text there, ``head`` what comes before it."""
    role = unescape(head.removeprefix(_START).removesuffix("\n"))
    return role.replace("%0A", "\n").replace("%25", "%"), unescape(body)


class Renderer:
    """Renders the turns of a conversation one more at a time."""

    def __init__(self, template: Template) -> None:
        self.template = template
        self.frames: dict[str, tuple[str, str]] = {}  # what the template put around the last text of a role

    def _frame(self, before: list[dict[str, str]], turn: dict[str, str], added: str, start: int) -> tuple[int, int]:
        """Where the turn's text begins and ends in what the turn ``added``."""
        head, tail = self.frames.get(turn["role"], (None, ""))
        if head is None or not (added.startswith(head) and added.endswith(tail) and len(added) >= len(head) + len(tail)):
            head, found, tail = self.template([*before, turn | {"text": PROBE}])[start:].partition(PROBE)
            if not found or not (added.startswith(head) and added.endswith(tail)):
                return len(added), len(added)  # the template leaves this text out
            self.frames[turn["role"]] = head, tail
        return len(head), len(added) - len(tail)

    def render(self, context: list[dict[str, str]], turns: list[dict[str, str]]) -> tuple[str, list[tuple], int | None]:
        """What ``turns`` add behind ``context``: the text, (start, text start, text end,
        end) of each turn in it, and which turn, if any, first changed what stood before."""
        shown = self.template(context) if context else ""
        origin, spans = len(shown), []
        for number in range(len(turns)):
            longer = self.template([*context, *turns[: number + 1]])
            if not longer.startswith(shown):
                return self.template([*context, *turns])[origin:], [], number
            start = len(shown)
            first, last = self._frame([*context, *turns[:number]], turns[number], longer[start:], start)
            spans.append((start - origin, start + first - origin, start + last - origin, len(longer) - origin))
            shown = longer
        return shown[origin:], spans, None


_SPAN = ["turn", "start", "text_start", "text_end", "end", "learn"]
_SPAN_TYPE = pa.struct([*((name, pa.int64()) for name in _SPAN[:-1]), ("learn", pa.bool_())])
_COLUMNS = ["section", "text", "turns", "rewritten_at"]


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, learnt_roles: tuple[str, ...] = LEARNT_ROLES
) -> DataFrame:
    """Formats conversations given as rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``section`` (0, 1, 2...: joined in this order, the texts of a
    conversation are its whole output), ``text``, ``turns`` and ``rewritten_at``. Each of
    ``turns`` has its number, the place in ``text`` of all that it added (``start`` to
    ``end``) and of its own words (``text_start`` to ``text_end``), counted in characters,
    and ``learn``, true for the roles to learn from. ``rewritten_at`` is the turn that made
    the template change earlier output, else null; then ``turns`` is empty.

    A null role or text counts as empty. Turns without a number come last; turns with
    the same one, repeated rows included, all stay, in order of role and text. Rows
    without a ``conv_id`` make up one conversation. The sections of a conversation
    come out one after the other in one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renderer, current, section = Renderer(template), None, 0
        context: list[dict[str, str]] = []
        waiting: list[tuple[int | None, dict[str, str]]] = []
        done: list[tuple] = []

        def finish() -> None:
            nonlocal context, section
            numbers, messages = zip(*waiting, strict=True)
            text, spans, changed = renderer.render(context, list(messages))
            learn = (m["role"] in learnt_roles for m in messages)
            found = [dict(zip(_SPAN, (n, *s, on), strict=True)) for n, s, on in zip(numbers, spans, learn)]
            done.append((current, section, text, found, None if changed is None else numbers[changed]))
            context, section = [messages[-1]], section + 1
            waiting.clear()

        def batch() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(_SPAN_TYPE), pa.int64())
            done.clear()
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", *_COLUMNS])

        begun = False
        for rows in batches:
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in rows.columns), strict=True):
                if waiting and (conv_id != current or len(waiting) == SECTION):
                    finish()
                if conv_id != current or not begun:
                    current, section, context, begun = conv_id, 0, [], True
                waiting.append((turn, {"role": role, "text": text}))
            yield batch()
        if waiting:
            finish()
            yield batch()

    empty = F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    span = "STRUCT<turn: LONG, start: LONG, text_start: LONG, text_end: LONG, end: LONG, learn: BOOLEAN>"
    return rows.mapInArrow(run, f"conv_id LONG, section LONG, text STRING, turns ARRAY<{span}>, rewritten_at LONG")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads conversations back from what ``format_conversations`` returned for the default template.

    Per conversation: ``n_turns``, a digest of all roles and texts (each with a line
    break after it), length and digest of what is to be learnt, and the length of
    the whole output. ``formatted`` must come straight from ``format_conversations``,
    since the digests are taken over sections in their order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        all_turns = learnt = None
        key, n_turns, loss_chars, chars = None, 0, 0, 0

        def batch(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [[]] * len(names)
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for rows in batches:
            done = []
            for conv_id, section, text, turns in zip(*(rows[c].to_pylist() for c in ("conv_id", "section", "text", "turns")), strict=True):
                if section == 0:
                    if all_turns is not None:
                        done.append((key, n_turns, all_turns.hexdigest(), loss_chars, learnt.hexdigest(), chars))
                    key, n_turns, loss_chars, chars = conv_id, 0, 0, 0
                    all_turns, learnt = hashlib.sha256(), hashlib.sha256()
                for turn in turns:
                    start, end = turn["text_start"], turn["text_end"]
                    role, words = read_turn(text[turn["start"] : start], text[start:end])
                    all_turns.update(f"{role}\n{words}\n".encode())
                    if turn["learn"]:
                        learnt.update(words.encode())
                        loss_chars += len(words)
                n_turns += len(turns)
                chars += len(text)
            yield batch(done)
        if all_turns is not None:
            yield batch([(key, n_turns, all_turns.hexdigest(), loss_chars, learnt.hexdigest(), chars)])

    return formatted.mapInArrow(
        run, "conv_id LONG, n_turns LONG, turns_sha256 STRING, loss_chars LONG, loss_sha256 STRING, formatted_chars LONG"
    )
