"""Versions of records, links between suppliers and merged masters, on hand-written rows."""

from __future__ import annotations

import random
from datetime import timedelta

from pyspark.sql import functions as F

from sapor.operators import bridge, consolidate, history
from tests import feeds
from tests.conftest import rows

VALUES = ["vendor_mix_sid", "name", "slug", "density", "confirmed", "rejected"]


def records(spark, found):
    """Feed records of (mix_sid, minute, name), each on a page of its own."""
    made = [(m, feeds.T0 + timedelta(minutes=t), 1, f"p{t:05d}", 0, "v", n, None, "1.0", "true", None) for m, t, n in found]
    return spark.createDataFrame(made, f"mix_sid string, landed_at timestamp, download_id long, page_path string, position int, {', '.join(f'{v} string' for v in VALUES)}")


def test_a_value_that_comes_back_starts_a_further_version(spark):
    found = [("a", 1, "Fig"), ("a", 2, "Fig"), ("a", 3, None), ("a", 4, "Fig"), ("b", 2, "Plum"), (None, 9, "Lost")]
    got = rows(history.flavor_history(records(spark, found)), "mix_sid", "version", "name", "valid_from", "valid_to", "records")
    at = lambda minutes: feeds.T0 + timedelta(minutes=minutes)
    assert got == [("a", 1, "Fig", at(1), at(3), 2), ("a", 2, None, at(3), at(4), 1), ("a", 3, "Fig", at(4), None, 1), ("b", 1, "Plum", at(2), None, 1)]
    assert history.flavor_history(records(spark, found).limit(0)).count() == 0


def test_one_identifier_spans_many_tasks(spark):
    rnd = random.Random(3)
    found = [("hot", t, rnd.choice("xy")) for t in range(900)] + [(f"m{t % 90}", t, rnd.choice("xy")) for t in range(900, 1200)]
    wanted = []
    for mix_sid in {m for m, _, _ in found}:
        own, version = [r for r in found if r[0] == mix_sid], 0
        for k, (_, t, name) in enumerate(own):
            if k == 0 or own[k - 1][2] != name:
                version += 1
                wanted.append([mix_sid, version, name, t, None, 0])
                if version > 1:
                    wanted[-2][4] = t
            wanted[-1][5] += 1
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found_rows = history.flavor_history(records(spark, found)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    minute = lambda at: None if at is None else int((at - feeds.T0).total_seconds() // 60)
    got = sorted([r.mix_sid, r.version, r.name, minute(r.valid_from), minute(r.valid_to), r.records] for r in found_rows)
    assert got == sorted(wanted)


def test_each_status_of_a_pair_and_its_links(spark):
    links = [(1, 1, "10"), (1, 2, "a"), (2, 1, "20"), (3, 2, "c"), (4, 1, "40"), (5, 2, "d"), (6, 1, "60"), (7, 1, "60"), (7, 2, "f"), (7, 2, "f")]
    crosswalk = spark.createDataFrame(links, "flavor_id long, data_supplier_id int, identifier string")
    pairs = [("10", "a"), ("20", "b"), ("20", "b"), ("30", "c"), ("31", "c"), ("40", "d"), ("50", "e"), ("60", "f"), (None, "g"), ("70", None)]
    done = bridge.bridge_crosswalk(spark.createDataFrame(pairs, "api_id string, mix_sid string"), crosswalk, "flavor_id")
    assert rows(done.pairs.select("api_id", "mix_sid", F.coalesce("api_master", F.lit(0)), F.coalesce("feed_master", F.lit(0)), "status")) == [
        ("10", "a", 1, 1, "agree"), ("20", "b", 2, 0, "add_feed_link"), ("30", "c", 0, 3, "add_api_link"), ("31", "c", 0, 3, "add_api_link"),
        ("40", "d", 4, 5, "conflict"), ("50", "e", 0, 0, "unknown"), ("60", "f", 6, 7, "agree"),
    ]
    assert rows(done.crosswalk) == sorted([*links, (2, 2, "b"), (3, 1, "30"), (3, 1, "31")])


def test_masters_merge_and_their_links_follow(spark):
    catalog = feeds.catalog(
        spark,
        vendors=[(1, "Orvane", None, "OV"), (2, "Orvane", "orvane", "OV"), (3, "Orvane", "x", None), (4, "Orvane", "y", None)],
        flavors=[(10, 2, None, None, 1.1), (11, 1, "Fig Jam", None, None), (12, 2, "fig  jam", "fig", 1.2), (13, 3, "Fig Jam", "f", 1.0), (14, 1, "Plum", "plum", None)],
        vendor_ids=[(1, 2, "v1"), (2, 2, "v1"), (2, 1, "7")],
        flavor_ids=[(10, 1, "900"), (12, 1, "900"), (12, 2, "m12"), (14, 2, "m14"), (14, 2, "m14")],
    )
    done = consolidate.consolidate_catalog(catalog)
    got = {r.id: (r.vendor_id, r.name, r.slug, None if r.density is None else float(r.density), r.merged_ids) for r in done.flavors.collect()}
    assert got == {10: (1, "Fig Jam", "fig", 1.1, [10, 11, 12]), 13: (3, "Fig Jam", "f", 1.0, [13]), 14: (1, "Plum", "plum", None, [14])}
    assert sorted(r.id for r in done.catalog.vendor.collect()) == [1, 3, 4]
    assert rows(done.catalog.vendor_identifier) == [(1, 1, "7"), (1, 2, "v1")]
    assert rows(done.catalog.flavor_identifier) == [(10, 1, "900"), (10, 2, "m12"), (14, 2, "m14")]
    assert rows(done.redirects) == [("flavor", 11, 10), ("flavor", 12, 10), ("vendor", 2, 1)]


def test_consolidating_keeps_every_row_and_identifier(spark, sf001):
    from sapor.sources.catalog import catalog_from_folder

    prior = catalog_from_folder(spark, sf001)
    done = consolidate.consolidate_catalog(prior)
    stood_for = done.flavors.select(F.explode("merged_ids").alias("id"))
    assert rows(stood_for) == rows(prior.flavor, "id")
    linked = lambda c: rows(c.flavor_identifier.select("data_supplier_id", "identifier").distinct())
    assert linked(done.catalog) == linked(prior)
    again = consolidate.consolidate_catalog(done.catalog)
    assert again.redirects.count() == 0
