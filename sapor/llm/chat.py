"""Formatting conversations for training, with marks on what the model is to learn.

A compiled template renders each conversation. Control strings inside texts are
escaped reversibly, so texts can't end a turn or start one, and the formatted
text can be read back exactly. Conversations are streamed through sorted
partitions: one of any length needs no more memory than its longest turn.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.llm.templates import compile_template

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that must not appear in a text as such: this format's own and those of common others.
CONTROLS = (START, BETWEEN, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape }}<|im_sep|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    "<|im_end|>\n{% endfor %}"
)
#: Marks an escape; itself written with ``ITSELF`` after it, a split control string with ``SPLIT``.
MARK, ITSELF, SPLIT = "␛", "0", "1"
#: A long conversation is returned in parts of about so many characters, cut between turns.
PART = 1 << 20

_controls = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Splits every control string after its first character."""
    return _controls.sub(lambda m: m[0] + MARK + SPLIT, text.replace(MARK, MARK + ITSELF))


def unescape(text: str) -> str:
    return text.replace(MARK + SPLIT, "").replace(MARK + ITSELF, MARK)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, text, learned) from rows of (conv_id, turn, role, text).

    ``learned`` lists the start and end of what the template's generation blocks
    wrote. Turns are in order of their number, nulls first, equal ones by role and
    text; a null role or text is empty; rows without a conv_id are one conversation.
    A long conversation has several rows, which follow each other in its partition.
    """
    columns = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill = compile_template(template, {"escape": escape, "trim": str.strip})
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True))
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            text, size, learned, empty = [], 0, [], True
            for piece in fill({"role": role or "", "text": said or ""} for _, role, said in own):
                if piece:
                    text.append(piece[0])
                    if piece[1]:
                        learned.append({"start": size, "end": size + len(piece[0])})
                    size += len(piece[0])
                elif size >= PART:
                    yield row(conv_id, text, learned)
                    text, size, learned, empty = [], 0, [], False
            if text or empty:
                yield row(conv_id, text, learned)

    schema = "conv_id long, text string, learned array<struct<start: long, end: long>>"
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def row(conv_id: int | None, text: list[str], learned: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array(["".join(text)], pa.string()), pa.array([learned], spans)], ["conv_id", "text", "learned"])

    return ordered.mapInArrow(render, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted text of each conversation says, in digests.

    ``turns_sha256`` covers role, newline, text and newline of every turn,
    ``loss_sha256`` the learned text without anything between, both unescaped.
    Reads rows as ``format_conversations`` leaves them, in the same partitions.
    """
    turn = re.compile(re.escape(START) + "(.*?)" + re.escape(BETWEEN) + "(.*?)" + re.escape(END) + "\n", re.DOTALL)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("conv_id", "text", "learned")), strict=True))
        for conv_id, parts in groupby(rows, key=lambda r: r[0]):
            n = chars = size = 0
            said, learned = hashlib.sha256(), hashlib.sha256()
            for _, text, spans in parts:
                size += len(text)
                for m in turn.finditer(text):
                    n += 1
                    said.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode("utf-8", "replace"))
                for span in spans:
                    own = unescape(text[span["start"] : span["end"]])
                    chars += len(own)
                    learned.update(own.encode("utf-8", "replace"))
            found = [conv_id, n, said.hexdigest(), chars, learned.hexdigest(), size]
            yield pa.RecordBatch.from_pydict({k: pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for k, v in zip(names, found, strict=True)})

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(digest, schema)


def format_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its formatted text."""
    return read_back(format_conversations(turns.withColumn("conv_id", F.col("conv_id").cast("long"))))
