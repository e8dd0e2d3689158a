r"""Conversations as training texts: marked turns, placeholders and a loss mask.

A turn's content is a list of typed parts.  A visitor flattens it: text stays,
with control strings escaped, and each image, recording or document leaves a
placeholder in its place, while its reference and the number of tokens that it
expands to are noted in the order of the placeholders.

A turn reads ``<|turn|>role<|says|>content<|end|>``.  Inside roles and texts a
backslash comes before every backslash and between the two characters of ``<|``,
so a formatted text holds ``<|`` only where the template put it, and every text
can be read back unchanged.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A row of formatted text ends after the turn with which it gets this long (in characters); the next row goes on.
ROW_CHARS = 20_000
LEARNED_ROLES = ("assistant",)
CONTENT = "array<struct<kind:string,text:string,reference:string,width:int,height:int,length:double>>"
FORMATTED = ("conv_id long, place long, text string, loss array<struct<start:long,end:long>>, "
             "attachments array<struct<kind:string,reference:string,tokens:long>>")

_TO_ESCAPE = re.compile(r"\\|(?:(?<=<)|\A)\|")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(\w+)\|>")


def escaped(text: str) -> str:
    return _TO_ESCAPE.sub(r"\\\g<0>", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Turns parts into formatted text; ``attachments`` collects what the placeholders stand for."""

    def __init__(self, patch: int = 28, tokens_per_second: float = 25, tokens_per_page: int = 1500):
        self.patch, self.tokens_per_second, self.tokens_per_page = patch, tokens_per_second, tokens_per_page
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        """A part without a kind is text; one of an unknown kind counts as a document."""
        return {"text": self.text, None: self.text, "image": self.image, "audio": self.audio}.get(part["kind"], self.document)(part)

    def text(self, part: dict) -> str:
        return escaped(part["text"] or "")

    def image(self, part: dict) -> str:
        return self._placeholder("image", part, math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch))

    def audio(self, part: dict) -> str:
        return self._placeholder("audio", part, math.ceil((part["length"] or 0) * self.tokens_per_second))

    def document(self, part: dict) -> str:
        return self._placeholder("document", part, math.ceil(part["length"] or 0) * self.tokens_per_page)

    def _placeholder(self, kind: str, part: dict, tokens: int) -> str:
        self.attachments.append({"kind": kind, "reference": part["reference"], "tokens": tokens})
        return f"<|{kind}|>"


class _Row:
    """Formatted turns of one conversation that go into one row."""

    def __init__(self, conversation: int | None):
        self.conversation, self.visitor = conversation, PartVisitor()
        self.pieces: list[str] = []
        self.length, self.loss = 0, []

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def add_turn(self, role: str | None, content: list[dict] | None) -> None:
        self._add(f"<|turn|>{escaped(role or '')}<|says|>")
        for part in content or []:
            start, noted = self.length, len(self.visitor.attachments)
            self._add(self.visitor.visit(part))
            if role in LEARNED_ROLES and noted == len(self.visitor.attachments) and start < self.length:
                self.loss.append({"start": start, "end": self.length})
        self._add("<|end|>")


def as_content(text: Column) -> Column:
    """Plain text as a content of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"), F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"), F.lit(None).cast("double").alias("length")))


def format_conversations(turns: DataFrame, content: Column | None = None) -> DataFrame:
    """Conversations as formatted text, in one row or, if long, in several, ordered by ``place``.

    ``turns`` has a row per turn with ``conv_id``, ``turn`` and ``role``;
    ``content`` is its parts (type ``CONTENT``), by default its column ``text``.
    ``loss`` has the spans, in characters of the row's text, that a model learns
    from: the texts of assistants.  ``attachments`` has an entry per placeholder.

    Turns come in ascending order, a NULL turn first; rows of the same turn are
    ordered by role and content, and repeated rows stay.  NULL roles, texts and
    contents count as empty.  Rows without conv_id form one conversation.
    Other columns are not looked at.
    """
    plain = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"), turns["role"].cast("string").alias("role"),
                         (as_content(turns["text"]) if content is None else content.cast(CONTENT)).alias("content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 33
        row, done = None, []

        def finished() -> pa.RecordBatch:
            nonlocal place
            names = ["conv_id", "place", "text", "loss", "attachments"]
            values = [[r.conversation for r in done], list(range(place, place + len(done))), ["".join(r.pieces) for r in done],
                      [r.loss for r in done], [r.visitor.attachments for r in done]]
            types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                     pa.list_(pa.struct({"kind": pa.string(), "reference": pa.string(), "tokens": pa.int64()}))]
            place += len(done)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

        for batch in batches:
            for conversation, role, parts in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "content")]):
                if row is None or row.conversation != conversation or row.length >= ROW_CHARS:
                    if row:
                        done.append(row)
                    row = _Row(conversation)
                row.add_turn(role, parts)
            if done:
                yield finished()
        if row:
            done.append(row)
            yield finished()

    # ranges by conversation and turn: a conversation that holds most turns is spread over several tasks
    return plain.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "content").mapInArrow(run, FORMATTED)


def read_turns(text: str) -> Iterator[tuple[str, str, list[str]]]:
    """Role, text (without placeholders) and the kinds of the attachments of each turn of a formatted text."""
    for role, content in _TURN.findall(text):
        yield unescaped(role), unescaped(_PLACEHOLDER.sub("", content)), _PLACEHOLDER.findall(content)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Each conversation as read back from its formatted rows: sizes, and digests of its turns and of what is learned.

    The digests run over a conversation's rows in their order, one row at a time,
    so a conversation of any length takes little memory.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, open_, done = None, False, []
        turns = learned = None
        n_turns = loss_chars = chars = 0
        names = [c.split()[0] for c in schema.split(", ")]

        def close() -> None:
            done.append({"conv_id": conversation, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                         "loss_sha256": learned.hexdigest(), "formatted_chars": chars})

        def finished() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            out = pa.RecordBatch.from_arrays([pa.array([d[n] for d in done], t) for n, t in zip(names, types)], names)
            done.clear()
            return out

        for batch in batches:
            for here, text, loss in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "text", "loss")]):
                if not open_ or here != conversation:
                    if open_:
                        close()
                    conversation, open_, n_turns, loss_chars, chars = here, True, 0, 0, 0
                    turns, learned = hashlib.sha256(), hashlib.sha256()
                for role, said, _ in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in loss:
                    part = unescaped(text[span["start"]:span["end"]])
                    learned.update(part.encode())
                    loss_chars += len(part)
                chars += len(text)
            if done:
                yield finished()
        if open_:
            close()
            yield finished()

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "text", "loss").mapInArrow(run, schema)
