"""Misspelled keys against brute force; sheets against the catalog and replayed copies on hand-written rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sapor.operators.misspellings import near_keys
from sapor.plans import load as L
from sapor.plans.reconcile import reconcile_keys
from sapor.plans.replay import replay_quarantine
from tests.conftest import rows
from tests.feeds import catalog, flavor, page, pages_df, vendor
from tests.test_sheets import _levenshtein


@pytest.mark.parametrize("distance", [1, 2])
def test_near_keys_equal_brute_force(spark, distance):
    rnd = random.Random(distance)

    def misspelled(key: str) -> str:
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randint(0, len(key))
            key = key[:at] + rnd.choice(["", "a", "é", "𝒳"]) + key[at + rnd.randint(0, 1):]
        return key

    base = ["".join(rnd.choice("abé𝒳 ") for _ in range(n)) for n in (0, 1, 2, 3, 4, 5, 8, 13, 14, 15, 16, 17, 18, 19, 30, 60)]
    left = sorted({(g, misspelled(k)) for g in "xy" for k in base for _ in range(3)})
    right = sorted({(g, misspelled(k)) for g in "xz" for k in base for _ in range(3)})
    wanted = [(g, a, b, _levenshtein(a, b)) for g, a in left for h, b in right if g == h and _levenshtein(a, b) <= distance]
    tables = [spark.createDataFrame([*t, ("x", None), (None, "aa")], "g string, key string") for t in (left, right)]
    assert rows(near_keys(*tables, ["g"], distance)) == sorted(wanted)


def test_each_status_of_a_key(spark):
    sheet = [(1, "fig jam"), (1, "fig jam"), (1, "vanila bean"), (1, "vanilla been"), (1, "blend 12"), (1, "figs"), (1, "abc"), (1, ""), (1, None), (2, "plum tart")]
    masters = [(1, "fig jam", 9), (1, "fig jam", 4), (1, "vanilla bean", 5), (1, "blend 13", 6), (1, "fig", 7), (1, "fogs", 8), (1, "abd", 10), (1, "", 11), (1, None, 12), (2, "plum tarts", 20), (2, "plum tar", 21), (3, "fig jam", 30)]
    got = reconcile_keys(spark.createDataFrame(sheet, "vendor_id long, key string"), spark.createDataFrame(masters, "vendor_id long, key string, master_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [
            (1, "fig jam", "fig jam", "match", 4),
            (1, "vanila bean", "vanilla bean", "similar", 5),
            (1, "vanilla been", "vanilla bean", "similar", 5),
            (1, "blend 12", None, "sheet_only", None),  # other digits
            (1, None, "blend 13", "catalog_only", 6),
            (1, "figs", "fig", "similar", 7),  # as close as "fogs", but smaller
            (1, None, "fogs", "catalog_only", 8),
            (1, "abc", None, "sheet_only", None),  # too short for an error
            (1, None, "abd", "catalog_only", 10),
            (2, "plum tart", "plum tar", "similar", 21),
            (2, None, "plum tarts", "catalog_only", 20),
            (3, None, "fig jam", "catalog_only", 30),
        ],
        key=str,
    )


def test_the_latest_copy_of_a_repeated_flavor_is_loaded(spark):
    """A made-up feed whose second and third pages repeat records of the first."""
    master = catalog(spark, vendors=[(1, "Acme", "acme", "ACM")], vendor_ids=[(1, 2, "vA")], flavors=[(10, 1, "Old", "old", 1.0), (11, 1, "Known", "k", 1.0)], flavor_ids=[(10, 2, "linked")])
    pages = [
        page("v.json", [vendor("vA", "Acme", "ACM"), vendor("vN", "No Code", None)], feed="vendors"),
        page("a.json", [flavor("linked", "First"), flavor("new", "Fig"), flavor("once", "Once"), flavor("tie", "Tie 0"), flavor("tie", "Tie 1")], minutes=5),
        page("b.json", [flavor("linked", "Late"), flavor("new", "Fig late"), flavor("known", "Known"), flavor("lost", "L", vendor="vN")], minutes=9),
        page("c.json", [flavor("linked", "Early"), flavor("new", "F", density=99), flavor("known", "K"), flavor("same", "Once"), flavor("same", "Once"), flavor("lost", "L", vendor="vN")], minutes=1),
    ]
    result = L.load_pages(pages_df(spark, pages), master)
    replay = replay_quarantine(result.staging, result.catalog)
    assert sorted(map(tuple, replay.outcomes.collect())) == [
        ("known", "b.json", 2, 2, 1, "linked", 11),
        ("linked", "b.json", 0, 3, 1, "updated", 10),
        ("lost", "b.json", 3, 2, None, "orphan", None),
        ("new", "b.json", 1, 2, 1, "inserted", 13),  # the copy with an impossible density doesn't count
        ("same", "c.json", 4, 2, 1, "linked", 12),  # the import has loaded "Once"
        ("tie", "a.json", 4, 2, 1, "inserted", 14),
    ]
    marks = {(r.page_path, r.position): r.replay for r in replay.quarantine.where(F.col("entity") == "flavor").collect()}
    assert marks == {
        ("a.json", 0): "superseded", ("b.json", 0): "loaded", ("c.json", 0): "superseded",
        ("a.json", 1): "superseded", ("b.json", 1): "loaded", ("c.json", 1): None,
        ("a.json", 3): "superseded", ("a.json", 4): "loaded",
        ("b.json", 2): "loaded", ("c.json", 2): "superseded",
        ("c.json", 3): "superseded", ("c.json", 4): "loaded",
        ("b.json", 3): "loaded", ("c.json", 5): "superseded",
    }
    assert rows(replay.changes.flavor, "id", "name", "change") == [(10, "Late", "updated"), (13, "Fig late", "inserted"), (14, "Tie 1", "inserted")]
