"""Chat turns as training text, with the place of each turn found by rendering.

A chat template is a black box: it takes messages and returns one text. To find
out which characters belong to which turn, the template renders a conversation
that grows turn by turn. What an output adds to the one before is the newest
turn. If an output does not begin with the one before, the template has
rewritten earlier turns, and no turn has a fixed place in it.

The text within a turn is found the same way: a rendered probe in its place
shows what the template puts before and after it.

A template sees all turns so far. So the work for a conversation grows with the
square of its length, unless the caller says how few turns the template looks
at. Then only those are remembered, and the length does not matter.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBE = "\ue000"  # a character without a meaning, in place of a turn's text
PIECES = "place bigint, role string, piece string, text_start bigint, text_end bigint, trained boolean, rewrites boolean"

# Strings that steer a model. In texts, a backslash goes in after their first character; one that is there already gets company.
_STEERING = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
_PLAIN, _ESCAPED = re.compile(rf"([<\[])(\\*){_STEERING}"), re.compile(rf"([<\[])\\(\\*){_STEERING}")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)

Template = Callable[[list[dict[str, str]]], str]


def escaped(text: str) -> str:
    """The text without strings that steer a model."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    """What ``escaped`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def marked_turns(messages: list[dict[str, str]]) -> str:
    """The default template: each turn's role and text between marks that no text can hold."""
    return "".join(f"<|turn|>{escaped(m['role'])}<|text|>{escaped(m['content'])}<|end|>\n" for m in messages)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts in an output of ``marked_turns``."""
    found = _TURN.findall(text)
    if sum(len(role) + len(said) + len("<|turn|><|text|><|end|>\n") for role, said in found) != len(text):
        raise ValueError("not a text of marked turns")
    return [(unescaped(role), unescaped(said)) for role, said in found]


class Renderer:
    """Renders one conversation turn by turn.

    The template is given all earlier turns, or the first one and the last
    ``reach`` of the others.
    """

    def __init__(self, template: Template, reach: int | None = None):
        self.template = template
        self.first: list[dict[str, str]] = []
        self.recent: deque[dict[str, str]] = deque(maxlen=reach)

    def add(self, role: str, text: str) -> tuple[str, int, int] | None:
        """What the template adds for a turn, and where the turn's text lies in it; None if earlier turns change."""
        earlier, turn = [*self.first, *self.recent], {"role": role, "content": text}
        before = self.template(earlier) if earlier else ""
        output, probed = self.template([*earlier, turn]), self.template([*earlier, {"role": role, "content": PROBE}])
        if self.first:
            self.recent.append(turn)
        else:
            self.first = [turn]
        if not (output.startswith(before) and probed.startswith(before)):
            return None
        piece, probed = output[len(before):], probed[len(before):]
        start = probed.rfind(PROBE)
        after = len(probed) - start - 1
        end = len(piece) - after
        if start < 0 or end < start or piece[:start] != probed[:start] or piece[end:] != probed[start + 1:]:
            return None
        return piece, start, end


def _rendered(batches: Iterator[pa.RecordBatch], template: Template, trained: frozenset[str], reach: int | None) -> Iterator[pa.RecordBatch]:
    renderer, current, place = None, None, 0
    for batch in batches:
        rows = []
        for conversation, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if renderer is None or conversation != current:
                renderer, current, place = Renderer(template, reach), conversation, 0
            found = renderer.add(role, text)
            rows.append((place, role, *(found or (None, None, None)), role in trained, found is None))
            place += 1
        if rows:
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))],
                                             ["conversation", *(field.split()[0] for field in PIECES.split(", "))])


def formatted(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str, template: Template = marked_turns,
              trained: tuple[str, ...] = ("assistant",), reach: int | None = None) -> DataFrame:
    """Render conversations and say which characters a model learns from.

    Args:
        template: takes messages with ``role`` and ``content``.
        trained: the roles whose texts are learnt.
        reach: for a template that looks at no earlier turns but the first one
            and so many before the newest. Long conversations then take time in
            proportion to their length. By default, it may look at all turns.

    Returns:
        One row per turn: ``conversation, place`` (from 0), ``role``, ``piece``
        (joined in order, the pieces are the conversation's text),
        ``text_start, text_end`` (the turn's own text in the piece, in code
        points), ``trained`` and ``rewrites``. Where ``rewrites`` is true, the
        template changes earlier turns or hides the text, and piece and places
        are NULL.

    Turns with equal numbers follow each other by role and text, and NULL
    numbers come first. A NULL role or text is empty; rows without a
    conversation form one. Every row becomes a turn, repeated rows included.
    A conversation's turns leave in order and in one partition.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.col(id_column).alias("conversation"), F.col(turn_column).alias("turn"), empty(role_column).alias("role"), empty(text_column).alias("text"))
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text").select("conversation", "role", "text")
    kind = rows.schema["conversation"].dataType.simpleString()
    return ordered.mapInArrow(partial(_rendered, template=template, trained=frozenset(trained), reach=reach), f"conversation {kind}, {PIECES}")


def folded(pieces: DataFrame, start: Callable[[], object], schema: str) -> DataFrame:
    """Fold the pieces of each conversation into one row without holding more than one of them.

    Args:
        pieces: as ``formatted`` returns them, in the same order.
        start: makes an object for each conversation; ``add(piece, text_start, text_end, trained)`` takes its pieces one by one, and ``row()`` returns the result.
        schema: of that result.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, last = None, None, None
        for batch in chain(batches, [None]):
            done = []
            columns = [] if batch is None else [column.to_pylist() for column in batch.columns]
            for conversation, *piece in zip(*columns):
                if state is None or conversation != current:
                    if state is not None:
                        done.append((current, *state.row()))
                    current, state = conversation, start()
                state.add(*piece)
            if batch is None and state is not None:
                done.append((current, *state.row()))
            last = last if batch is None else batch.schema.field(0).type
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, last) if i == 0 else pa.array(x) for i, x in enumerate(zip(*done))], ["conversation", *names])

    kind = pieces.schema["conversation"].dataType.simpleString()
    return pieces.select("conversation", "piece", "text_start", "text_end", "trained").mapInArrow(fold, f"conversation {kind}, {schema}")
