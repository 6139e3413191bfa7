"""Builders for small feeds and catalogs made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

from sapor.sources.catalog import SCHEMAS, Catalog, FLAVOR_TABLE, FLAVOR_XWALK, VENDOR_TABLE, VENDOR_XWALK

PAGE_SCHEMA = "page_path string, download_id bigint, feed string, page_number int, landed_at timestamp, body string"
T0 = datetime(2026, 3, 1, 10, 0, 0)


def page(path: str, records, download_id: int = 1, feed: str = "flavors", number: int = 1, minutes: int = 0, raw: str | None = None):
    body = raw if raw is not None else json.dumps(records)
    return (path, download_id, feed, number, T0 + timedelta(minutes=minutes), body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def catalog(spark, vendors=(), flavors=(), vendor_ids=(), flavor_ids=()) -> Catalog:
    flavors = [(i, v, n, s, None if d is None else Decimal(str(d))) for i, v, n, s, d in flavors]
    return Catalog(
        spark.createDataFrame(list(vendors), SCHEMAS[VENDOR_TABLE]),
        spark.createDataFrame(flavors, SCHEMAS[FLAVOR_TABLE]),
        spark.createDataFrame(list(vendor_ids), SCHEMAS[VENDOR_XWALK]),
        spark.createDataFrame(list(flavor_ids), SCHEMAS[FLAVOR_XWALK]),
    )


def flavor(mix_sid, name, vendor="vA", density=1.0, confirmed=True, rejected=False, **extra):
    rec = {"mix_sid": mix_sid, "name": name, "slug": None if name is None else name.lower().replace(" ", "-")}
    if density is not None:
        rec["density"] = density
    if confirmed is not ...:
        rec["confirmed"] = confirmed
    if rejected is not ...:
        rec["rejected"] = rejected
    if vendor is not ...:
        rec["vendor"] = None if vendor is None else {"mix_sid": vendor}
    rec.update(extra)
    return rec


def vendor(mix_sid, name, abbreviation, slug=None, id=None):
    return {"id": id, "mix_sid": mix_sid, "name": name, "slug": slug if slug is not None else name.lower(), "abbreviation": abbreviation}
