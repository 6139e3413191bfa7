"""Exact reading of landed JSON pages.

A page is one JSON document that should hold an array of records. Spark's JSON
functions re-render numbers (``1.0310`` comes back as ``1.031``) and accept
trailing garbage after a complete value, while the loader needs every field's
literal exactly as written and a strict status for each page. This module holds
the one per-page helper that needs Python: a strict scan built on the standard
library's JSON scanner, run Arrow-batched inside ``mapInArrow`` so that Spark
partitions the pages and everything downstream stays in Spark expressions.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Page statuses.
OK = "ok"
EMPTY = "empty"
NOT_ARRAY = "not_array"
MALFORMED = "malformed"

# Field modes.
TEXT = "text"  # string value decoded; any other value as its JSON literal
LITERAL = "literal"  # the JSON literal, strings keeping their quotes
PRESENT = "present"  # whether the key is present at all (even with null)

#: A task hands its records on whenever it has scanned so many bytes of page bodies.
HANDED_ON = 4_000_000
#: The setting for how many bytes of rows Spark sends to Python at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class _Number(str):
    """A JSON number kept as the exact text it was written with."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


_WS = re.compile(r"[ \t\n\r]*")


def make_decoder() -> json.JSONDecoder:
    """A strict decoder that keeps number literals as written and rejects NaN and Infinity."""
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def _skip_space(s: str, i: int) -> int:
    return _WS.match(s, i).end()


def _skip_key(s: str, i: int, decoder: json.JSONDecoder) -> tuple[str, int]:
    """The member name at ``i`` and where its value starts."""
    if s[i : i + 1] != '"':
        raise ValueError("expected a member name")
    key, i = decoder.raw_decode(s, i)
    i = _skip_space(s, i)
    if s[i : i + 1] != ":":
        raise ValueError("expected :")
    return key, _skip_space(s, i + 1)


def _end_of_value(s: str, i: int, decoder: json.JSONDecoder) -> int:
    """Where the JSON value at ``i`` ends, however deeply it nests; raises ValueError if it is malformed."""
    closers = []
    while True:
        if s[i : i + 1] in ("[", "{"):
            closers.append("]" if s[i] == "[" else "}")
            i = _skip_space(s, i + 1)
            if s[i : i + 1] != closers[-1]:
                if closers[-1] == "}":
                    _, i = _skip_key(s, i, decoder)
                continue
        else:
            _, i = decoder.raw_decode(s, i)
        # A value is complete, or an empty array or object is about to close.
        while closers:
            i = _skip_space(s, i)
            if s[i : i + 1] == closers[-1]:
                closers.pop()
                i += 1
            elif s[i : i + 1] == ",":
                i = _skip_space(s, i + 1)
                if closers[-1] == "}":
                    _, i = _skip_key(s, i, decoder)
                break
            else:
                raise ValueError("expected , or a closing bracket")
        else:
            return i


def _members(text: str, decoder: json.JSONDecoder) -> dict[str, str]:
    """The source text of each member of a well-formed JSON object; the last of repeated names counts."""
    found = {}
    i = _skip_space(text, 1)
    while text[i] != "}":
        key, start = _skip_key(text, i, decoder)
        end = _end_of_value(text, start, decoder)
        found[key] = text[start:end]
        i = _skip_space(text, end)
        if text[i] == ",":
            i = _skip_space(text, i + 1)
    return found


def _decode_outer(text: str, decoder: json.JSONDecoder, levels: int = 2):
    """A well-formed value that may nest too deeply to decode: only its ``levels`` outer objects are then told apart.

    What lies deeper stands as an empty list or object; fields holding arrays or objects are given by their source text.
    """
    try:
        return decoder.raw_decode(text)[0]
    except RecursionError:
        if text[0] != "{" or levels == 0:
            return {} if text[0] == "{" else []
        return {key: _decode_outer(member, decoder, levels - 1) for key, member in _members(text, decoder).items()}


def _decode(s: str, i: int, decoder: json.JSONDecoder):
    """The JSON value at ``i`` and where it ends."""
    try:
        return decoder.raw_decode(s, i)
    except RecursionError:
        end = _end_of_value(s, i, decoder)
        return _decode_outer(s[i:end], decoder), end


def _clean(text: str | None) -> str | None:
    """Strings with lone surrogates (from escapes like ``\\ud800``) cannot be UTF-8; replace them."""
    if text is None:
        return None
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "replace").decode("utf-8")


def as_text(value) -> str | None:
    """A string's characters; any other scalar as its JSON literal."""
    return _clean(str(value)) if isinstance(value, str) else as_literal(value)


def as_literal(value) -> str | None:
    """The JSON literal of a decoded scalar, numbers as written."""
    if value is None:
        return None
    return str(value) if isinstance(value, _Number) else _clean(json.dumps(value, ensure_ascii=False))


def scan_page(body: str | None, decoder: json.JSONDecoder | None = None):
    """Strict status of one page and its top-level elements.

    Returns ``(status, element_count, elements)`` where each element is
    ``(decoded_value, raw_text)``. Elements are returned only for ``ok`` pages.
    """
    if body is None or body.strip() == "":
        return EMPTY, None, []
    dec = decoder or make_decoder()
    s = body
    n = len(s)
    i = _WS.match(s, 0).end()
    try:
        if i < n and s[i] == "[":
            items = []
            i = _WS.match(s, i + 1).end()
            if i < n and s[i] == "]":
                i += 1
            else:
                while True:
                    value, end = _decode(s, i, dec)
                    items.append((value, s[i:end]))
                    i = _WS.match(s, end).end()
                    if i < n and s[i] == ",":
                        i = _WS.match(s, i + 1).end()
                        continue
                    if i < n and s[i] == "]":
                        i += 1
                        break
                    raise ValueError("expected , or ]")
            if _WS.match(s, i).end() != n:
                raise ValueError("extra data")
            return OK, len(items), items
        _, end = _decode(s, i, dec)
        if _WS.match(s, end).end() != n:
            raise ValueError("extra data")
        return NOT_ARRAY, None, []
    except ValueError:
        return MALFORMED, None, []


@dataclass(frozen=True)
class Field:
    """One output column taken from each record: ``path`` is a key or ``parent.key``."""

    name: str
    path: str
    mode: str = TEXT

    @cached_property
    def parts(self) -> list[str]:
        return self.path.split(".")


def _extract(record: dict, raw: str, field: Field, decoder: json.JSONDecoder):
    """One field of a record, whose source text is ``raw``."""
    parts = field.parts
    node = record
    for key in parts[:-1]:
        node = node.get(key) if isinstance(node, dict) else None
        if not isinstance(node, dict):
            return False if field.mode == PRESENT else None
    last = parts[-1]
    if field.mode == PRESENT:
        return last in node
    value = node.get(last)
    escaped = field.mode == LITERAL and isinstance(value, str) and "\\" in raw
    if escaped or isinstance(value, (dict, list)):
        # Decoding loses how these were written.
        for key in parts:
            raw = _members(raw, decoder)[key]
        return raw
    return as_literal(value) if field.mode == LITERAL else as_text(value)


def page_slices(batch: pa.RecordBatch, body_col: str = "body") -> Iterator[tuple[pa.RecordBatch, Iterator[str | None]]]:
    """The pages of a batch, a few at a time, each time with their bodies.

    Bodies become Python strings one by one, so a task's memory doesn't grow with the batches that Spark sends.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(body_col)), 0).to_pylist()
    start, held = 0, 0
    for row, length in enumerate(lengths, 1):
        held += length
        if held >= HANDED_ON or row == len(lengths):
            part = batch.slice(start, row - start)
            yield part, (body.as_py() for body in part.column(body_col))
            start, held = row, 0


def scanned(pages: DataFrame, run, schema: T.StructType | str) -> DataFrame:
    """The pages as ``run`` scans them, sent to it a few at a time.

    A Python worker holds two batches at once, and Spark fills each with 64 MB of pages unless told
    otherwise. So the session gets a smaller limit here, if it has none of its own.
    """
    conf = pages.sparkSession.conf
    if BATCH_BYTES not in conf.getAll:
        conf.set(BATCH_BYTES, str(HANDED_ON))
    return pages.mapInArrow(run, schema)


def _arrow_type(mode: str):
    return pa.bool_() if mode == PRESENT else pa.string()


def _spark_type(mode: str):
    return T.BooleanType() if mode == PRESENT else T.StringType()


def page_status(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds ``status`` and ``records`` (element count of ok pages) to every page row; drops the body."""
    keep = [c for c in pages.columns if c != body_col]
    schema = T.StructType(
        [pages.schema[c] for c in keep]
        + [T.StructField("status", T.StringType()), T.StructField("records", T.IntegerType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dec = make_decoder()
        for batch, bodies in (part for batch in batches for part in page_slices(batch, body_col)):
            statuses, counts = [], []
            for body in bodies:
                status, count, _ = scan_page(body, dec)
                statuses.append(status)
                counts.append(count)
            cols = [batch.column(c) for c in keep]
            cols += [pa.array(statuses, pa.string()), pa.array(counts, pa.int32())]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["status", "records"])

    return scanned(pages.select(*keep, body_col), run, schema)


def page_records(
    pages: DataFrame,
    fields: Sequence[Field],
    body_col: str = "body",
    keep_raw: bool = False,
) -> DataFrame:
    """One row per JSON-object element of every ``ok`` page.

    Carries the page's other columns, the 0-based ``position`` in the array
    (non-object elements keep their slot but give no row), the requested fields,
    and optionally ``raw``: the element's exact source text.
    """
    keep = [c for c in pages.columns if c != body_col]
    out_fields = [pages.schema[c] for c in keep] + [T.StructField("position", T.IntegerType())]
    if keep_raw:
        out_fields.append(T.StructField("raw", T.StringType()))
    out_fields += [T.StructField(f.name, _spark_type(f.mode)) for f in fields]
    schema = T.StructType(out_fields)
    names = [f.name for f in schema.fields]
    fields = list(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dec = make_decoder()
        for batch, bodies in (part for batch in batches for part in page_slices(batch, body_col)):
            src, positions, raws = [], [], []
            values = [[] for _ in fields]
            for row, body in enumerate(bodies):
                status, _, items = scan_page(body, dec)
                if status != OK:
                    continue
                for pos, (value, raw) in enumerate(items):
                    if not isinstance(value, dict):
                        continue
                    src.append(row)
                    positions.append(pos)
                    if keep_raw:
                        raws.append(_clean(raw))
                    for k, f in enumerate(fields):
                        values[k].append(_extract(value, raw, f, dec))
            take = pa.array(src, pa.int64())
            cols = [batch.column(c).take(take) for c in keep]
            cols.append(pa.array(positions, pa.int32()))
            if keep_raw:
                cols.append(pa.array(raws, pa.string()))
            cols += [pa.array(v, _arrow_type(f.mode)) for v, f in zip(values, fields)]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return scanned(pages.select(*keep, body_col), run, schema)


# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
