"""Conversations as training text.

A turn is a list of typed parts: text, image, audio or document.  A visitor flattens the
parts in order.  Text is written as it is; every other part becomes a numbered placeholder,
and its reference, its position and the tokens that will stand in its place are recorded.

Turns stand between control strings such as ``<|im_start|>``.  The same strings inside a
text are escaped, so nobody can open a turn by writing one: after ``<`` and any number of
backslashes, a ``|`` gets one backslash more.  Reading back takes one away.

Only the text of assistant turns is learnt: ``loss`` holds its ranges in the formatted text.

Defined cases: turns are ordered by turn, then role and text, with nulls first; null roles
and texts are empty; repeated rows are separate turns; a conversation without rows does not
exist, and an empty table gives an empty result; unknown part types are an error; other
columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 576, "audio": 25, "document": 800}

PARTS = "array<struct<type:string,text:string,ref:string,units:long>>"
FORMATTED = ("conv_id {id}, formatted string, loss array<struct<start:long,end:long>>, "
             "attachments array<struct<kind:string,ref:string,start:long,tokens:long>>, attachment_tokens long")


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escaped(role).replace("%", "%25").replace("\n", "%0A")


def _role(line: str) -> str:
    return unescaped(line.replace("%0A", "\n").replace("%25", "%"))


class Flattener:
    """Visits the parts of a conversation in order and writes its text."""

    def __init__(self) -> None:
        self.out: list[str] = []
        self.length = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def write(self, text: str) -> None:
        self.out.append(text)
        self.length += len(text)

    def visit_turn(self, role: str, parts: list[dict]) -> None:
        self.write(f"{START}{_role_line(role)}\n")
        start = self.length
        # Text parts are escaped together, so a control string can't be put together from two of them.
        held = ""
        for part in parts:
            if part["type"] == "text":
                held += part["text"] or ""
            else:
                self.write(escaped(held))
                held = ""
                self.visit_attachment(part)
        self.write(escaped(held))
        if role == "assistant":
            self.loss.append({"start": start, "end": self.length})
        self.write(END)

    def visit_attachment(self, part: dict) -> None:
        kind = part["type"]
        if kind not in TOKENS_PER_UNIT:
            raise ValueError(f"unknown part type {kind!r}")
        tokens = TOKENS_PER_UNIT[kind] * (1 if part["units"] is None else part["units"])
        self.attachments.append({"kind": kind, "ref": part["ref"], "start": self.length, "tokens": tokens})
        self.write(f"<|{kind}:{len(self.attachments)}|>")


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from a formatted conversation; placeholders stay as they are written."""
    turns = []
    for block in formatted.split(END)[:-1]:
        role, _, text = block.removeprefix(START).partition("\n")
        turns.append((_role(role), unescaped(text)))
    return turns


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and parts."""
    order = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.col("parts").cast(PARTS).alias("parts"))
    kind = dict(turns.dtypes)["conv_id"]
    whole = turns.select("conv_id", order.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for turns in batch["turns"].to_pylist():
                visitor = Flattener()
                for turn in turns:
                    visitor.visit_turn(turn["role"], turn["parts"] or [])
                done.append(visitor)
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            found = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(["".join(v.out) for v in done], pa.string()), pa.array([v.loss for v in done], spans),
                 pa.array([v.attachments for v in done], found), pa.array([sum(a["tokens"] for a in v.attachments) for v in done], pa.int64())],
                names=["conv_id", "formatted", "loss", "attachments", "attachment_tokens"])

    return whole.mapInArrow(write, FORMATTED.format(id=kind))


def text_turns(conversations: DataFrame) -> DataFrame:
    """Rows with one text each as rows of typed parts."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("long").alias("units"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def formatting_report(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text under the loss mask, as digests."""
    done = format_conversations(text_turns(conversations))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, loss in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist(), strict=True):
                turns = turns_of(text)
                learnt = "".join(unescaped(text[s["start"] : s["end"]]) for s in loss)
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), digest(learnt), len(text)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                             names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = dict(done.dtypes)["conv_id"]
    return done.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
