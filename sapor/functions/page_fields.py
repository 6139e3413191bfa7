"""What broken pages still hold, and which fields records carry.

Both read pages with the strict scanner of :mod:`sapor.functions.json_pages`, within
the tasks that Spark deals the pages to.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.functions import json_pages as jp


def complete_records(body: str, decoder) -> Iterator[tuple[int, dict, str]]:
    """(position, record, source text) of the objects that stand whole in an array before it breaks off."""
    i = jp._skip_space(body, 0)
    if body[i : i + 1] != "[":
        return
    position, i = 0, jp._skip_space(body, i + 1)
    while True:
        try:
            value, end = jp._decode(body, i, decoder)
        except ValueError:
            return
        if isinstance(value, dict):
            yield position, value, body[i:end]
        i = jp._skip_space(body, end)
        if body[i : i + 1] != ",":
            return
        position, i = position + 1, jp._skip_space(body, i + 1)


def salvage_pages(pages: DataFrame) -> DataFrame:
    """Every complete record of pages that were cut off, with its position in the whole page.

    Pages without one, such as error pages, give nothing. ``record`` is the record's text as written.
    """
    fields = [jp.Field("mix_sid", "mix_sid"), jp.Field("name", "name")]
    names = ["feed", "page_path", "position", "mix_sid", "name", "record"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = jp.make_decoder()
        for batch, bodies in (part for batch in batches for part in jp.page_slices(batch)):
            found: list[tuple] = []
            for feed, path, body in zip(*(batch.column(c).to_pylist() for c in ("feed", "page_path")), bodies, strict=True):
                if jp.scan_page(body, decoder)[0] == jp.MALFORMED:
                    for position, record, raw in complete_records(body, decoder):
                        found.append((feed, path, position, *(jp._extract(record, raw, f, decoder) for f in fields), jp._clean(raw)))
            types = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]
            columns = zip(*found, strict=True) if found else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return jp.scanned(pages.select("feed", "page_path", "body"), run, "feed string, page_path string, position int, mix_sid string, name string, record string")


def json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, jp._Number):
        return "number"
    return {str: "string", dict: "object", list: "array"}[type(value)]


def profile_feed_fields(pages: DataFrame) -> DataFrame:
    """How many records of each feed hold a field with each JSON type, and when their first and last pages landed.

    Fields of an object within a record are named ``outer.inner``; what lies deeper doesn't count.
    """
    schema = "feed string, field string, type string, records long, first_landed_at timestamp, last_landed_at timestamp"
    names = ["feed", "field", "type", "records", "first_landed_at", "last_landed_at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = jp.make_decoder()
        for batch, bodies in (part for batch in batches for part in jp.page_slices(batch)):
            found: dict[tuple, list] = {}
            landed = batch.column("landed_at")
            times = landed.cast(pa.int64()).to_pylist()
            for feed, body, at in zip(batch.column("feed").to_pylist(), bodies, times, strict=True):
                for record, _ in jp.scan_page(body, decoder)[2]:
                    if not isinstance(record, dict):
                        continue
                    fields = {(name, json_type(value)) for name, value in record.items()}
                    for outer, value in record.items():
                        if isinstance(value, dict):
                            fields.update((f"{outer}.{inner}", json_type(v)) for inner, v in value.items())
                    for name, kind in fields:
                        seen = found.setdefault((feed, jp._clean(name), kind), [0, at, at])
                        seen[:] = seen[0] + 1, min(seen[1], at), max(seen[2], at)
            rows = [(*key, *seen) for key, seen in found.items()]
            types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[] for _ in names], types, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns[:4], *(c.cast(landed.type) for c in columns[4:])], names)

    counted = jp.scanned(pages.select("feed", "body", "landed_at"), run, schema)
    return counted.groupBy("feed", "field", "type").agg(
        F.sum("records").alias("records"), F.min("first_landed_at").alias("first_landed_at"), F.max("last_landed_at").alias("last_landed_at")
    )


# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
