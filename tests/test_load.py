"""One made-up load covering every outcome and the merge decisions, then a second run and edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sapor.operators import merge as M
from sapor.plans import load as L
from sapor.plans import rerun as R
from tests.conftest import rows
from tests.feeds import catalog, flavor, page, pages_df, vendor


@pytest.fixture(scope="module")
def scenario(spark):
    # Made-up catalog: vendor 1 is linked by supplier 2 as vA; vendors 4 and 9 share a natural key.
    cat = catalog(
        spark,
        vendors=[(1, "Acme", "acme", "ACM"), (4, "Dup", "dup", "DU"), (9, "Dup", "dup2", "DU")],
        vendor_ids=[(1, 2, "vA"), (1, 1, "vS1")],
        flavors=[
            (10, 1, "Old Name", "old", 1.0),
            (11, 1, "Shared", "sh", 1.0),
            (12, 1, "Lemon", "lemon", 1.1),
            (13, 1, "B-target", "bt", 1.0),
        ],
        flavor_ids=[(10, 2, "f1"), (11, 2, "f2"), (11, 2, "f3"), (12, 1, "fS1"), (13, 2, "fRen")],
    )
    vendors_p1 = [
        vendor("vA", "Acme New", "ACM", slug="acme-new", id=1),
        vendor("vB", "Dup", "DU", id=2),
        vendor("vC", "NewCo", "NC", slug="newco", id=3),
        vendor("vD", "NewCo", "NC", slug="newco2", id=5),
        vendor("vE", "NullCode", None, id=6),
        vendor("vF", "LongCode", "SIXCHR", id=7),
        vendor("vU", "Unused", "U", id=8),
    ]
    vendors_p2 = [vendor("vA", "Acme Second", "ACM", id=9)]
    flavors_p1 = [
        flavor("f1", "Renamed", density=None),
        flavor("f2", "Shared Two"),
        flavor("f3", "Shared Three"),
        flavor("fS1", "Lemon"),
        flavor("fNew1", "Twin"),
        flavor("fNew2", "Twin"),
        flavor("fRen", "A-name"),
        flavor("fA", "B-target"),
        flavor("fX", "Exact", density=1.00005),
        flavor("fOver", "Over", density=9.99995),
        flavor("fRep", "Rep one"),
        flavor("fOrph", "Orphan", vendor="vZZ"),
        flavor("fNull", "No vendor", vendor=None),
        flavor("fNC", "Null code vendor", vendor="vE"),
        flavor("fLong", "Long code vendor", vendor="vF"),
        flavor("fB1", "Bee", vendor="vB"),
        flavor("fC1", "Cee", vendor="vC"),
        flavor("fD1", "Dee", vendor="vD"),
    ]
    flavors_p2 = [
        flavor("fRep", "Rep two"),
        flavor("fSkip1", "s1", confirmed=...),
        flavor("fSkip2", "s2", rejected=True),
        flavor("fSkip3", "s3", confirmed=0),
        flavor("fSkip4", "s4", confirmed=""),
        flavor("fAcc1", "Acc one", confirmed=1, rejected=...),
        flavor("fAcc2", "Acc two", confirmed="0"),
        flavor("fU", "Unused vendor", vendor="vU", confirmed=False),
    ]
    rows = [
        page("landing/vendors/r1/vendors1.json", vendors_p1, download_id=1, feed="vendors"),
        page("landing/vendors/r1/vendors2.json", vendors_p2, download_id=1, feed="vendors", number=2),
        page("landing/flavors/r2/atf1.json", flavors_p1, download_id=2),
        page("landing/flavors/r2/atf2.json", flavors_p2, download_id=2, number=2),
        page("landing/flavors/r2/atf3.json", None, download_id=2, number=3, raw='[{"mix_sid": "cut'),
    ]
    pages = pages_df(spark, rows)
    result = L.load_pages(pages, cat)
    return pages, cat, result


def _outcomes(result, entity):
    got = result.outcomes.where(F.col("entity") == entity).select("identifier", "outcome", "master_id").collect()
    return {(r["identifier"]): (r["outcome"], r["master_id"]) for r in got if r["identifier"] != "fRep"}


def test_vendor_outcomes(scenario):
    _, _, result = scenario
    assert _outcomes(result, "vendor") == {
        "vA": ("updated", 1),
        "vB": ("linked", 4),
        "vC": ("inserted", 10),
        "vD": ("inserted", 10),
        "vE": ("invalid", None),
        "vF": ("invalid", None),
        "vU": ("unreferenced", None),
    }


def test_flavor_outcomes(scenario):
    _, _, result = scenario
    got = _outcomes(result, "flavor")
    assert got == {
        "f1": ("updated", 10),
        "f2": ("updated", 11),
        "f3": ("updated", 11),
        "fS1": ("linked", 12),
        "fNew1": ("inserted", 19),
        "fNew2": ("duplicate", None),
        "fRen": ("updated", 13),
        "fA": ("linked", 13),
        "fX": ("inserted", 20),
        "fOver": ("invalid", None),
        "fOrph": ("orphan", None),
        "fNull": ("orphan", None),
        "fNC": ("orphan", None),
        "fLong": ("orphan", None),
        "fB1": ("inserted", 16),
        "fC1": ("inserted", 17),
        "fD1": ("inserted", 18),
        "fSkip1": ("skipped", None),
        "fSkip2": ("skipped", None),
        "fSkip3": ("skipped", None),
        "fSkip4": ("skipped", None),
        "fAcc1": ("inserted", 14),
        "fAcc2": ("inserted", 15),
        "fU": ("skipped", None),
    }
    reps = result.outcomes.where(F.col("identifier") == "fRep").select("outcome").collect()
    assert [r[0] for r in reps] == ["invalid", "invalid"]
    assert result.outcomes.count() == result.outcomes.select("entity", "page_path", "position").distinct().count()


def test_catalog_after(scenario):
    _, _, result = scenario
    vendors = {r["id"]: tuple(r)[1:] for r in result.catalog.vendor.collect()}
    assert vendors[1] == ("Acme New", "acme-new", "ACM")
    assert vendors[10] == ("NewCo", "newco", "NC")
    assert len(vendors) == 4
    flavors = {r["id"]: tuple(r)[1:] for r in result.catalog.flavor.collect()}
    assert flavors[10] == (1, "Renamed", "renamed", None)
    assert flavors[11] == (1, "Shared Two", "shared-two", Decimal("1.0000"))
    assert flavors[12] == (1, "Lemon", "lemon", Decimal("1.1000"))
    assert flavors[13] == (1, "A-name", "a-name", Decimal("1.0000"))
    assert flavors[20] == (1, "Exact", "exact", Decimal("1.0001"))
    assert flavors[16][0] == 4 and flavors[17][0] == 10
    assert sorted(flavors) == list(range(10, 21))
    links = {(r[0], r[2]) for r in result.catalog.flavor_identifier.where(F.col("data_supplier_id") == 2).collect()}
    assert (12, "fS1") in links and (13, "fA") in links and (19, "fNew1") in links
    assert not any(i == "fNew2" for _, i in links)
    vlinks = {(r[0], r[2]) for r in result.catalog.vendor_identifier.collect()}
    assert {(4, "vB"), (10, "vC"), (10, "vD")} <= vlinks


def test_second_run_applies_linked_attributes_and_third_is_fixpoint(scenario, spark, tmp_path):
    pages, cat, _ = scenario
    report = R.rerun_to_fixpoint(pages, cat, str(tmp_path / "versions"))
    runs = sorted({r["run"] for r in report.collect()})
    assert runs in ([1, 2], [1, 2, 3])
    run2 = {(r["entity"], r["outcome"]): r["n"] for r in report.where(F.col("run") == 2).collect()}
    assert ("flavor", "inserted") not in run2 and ("flavor", "linked") not in run2


def test_empty_catalog_ids_start_at_one(spark):
    cat = catalog(spark)
    pages = pages_df(
        spark,
        [
            page("v/vendors1.json", [vendor("vB", "Bee", "B"), vendor("vA", "Ay", "A")], feed="vendors"),
            page("f/atf1.json", [flavor("fb", "x", vendor="vB"), flavor("fa", "y", vendor="vA")]),
        ],
    )
    res = L.load_pages(pages, cat)
    assert sorted(tuple(r) for r in res.catalog.vendor.select("id", "name").collect()) == [(1, "Ay"), (2, "Bee")]
    assert sorted(tuple(r) for r in res.catalog.flavor.select("id", "name").collect()) == [(1, "y"), (2, "x")]


def test_empty_feed_changes_nothing(spark):
    cat = catalog(spark, vendors=[(1, "Acme", "acme", "ACM")], flavors=[(5, 1, "F", "f", 1.0)], flavor_ids=[(5, 2, "x")])
    res = L.load_pages(pages_df(spark, [page("f/atf1.json", [])]), cat)
    assert R.same_catalog(cat.conformed(), res.catalog.conformed())


def test_fail_mode_rejects_before_writing(spark):
    cat = catalog(spark)
    pages = pages_df(spark, [page("f/atf1.json", [flavor("f", "x", vendor="nobody")])])
    with pytest.raises(L.LoadRejected):
        L.load_pages(pages, cat, on_invalid="fail")


def test_bad_page_policies(spark):
    cat = catalog(spark)
    pages = pages_df(
        spark,
        [
            page("v/vendors1.json", [vendor("vA", "Ay", "A")], feed="vendors", download_id=1),
            page("f/atf1.json", [flavor("f1", "one")], download_id=2, number=1),
            page("f/atf2.json", None, download_id=2, number=2, raw='[{"mix_sid": "f2", "na'),
            page("f/atf3.json", [flavor("f3", "three")], download_id=2, number=3),
        ],
    )
    stop = {r["identifier"] for r in L.load_pages(pages, cat, on_bad="stop").flavor_outcomes.collect()}
    keep = {r["identifier"] for r in L.load_pages(pages, cat).flavor_outcomes.collect()}
    assert stop == {"f1"}
    assert keep == {"f1", "f3"}


def test_inserts_that_break_a_unique_key(spark):
    cat = catalog(spark, flavors=[(1, 7, "Held", "held", 1.0), (2, 7, "No slug", None, 1.0)])
    candidates = spark.createDataFrame(
        [
            ("p", 0, "a", 7, "held"),  # the master has this key
            ("p", 1, "b", 8, "held"),  # another vendor's
            ("p", 2, "d", 7, "new"),  # a later candidate for the key of "c"
            ("p", 3, "c", 7, "new"),
            ("p", 4, "e", 7, "New"),  # slugs compare exactly
            ("p", 5, "f", 7, None),
            ("p", 6, "g", 7, None),
        ],
        "page_path string, position int, identifier string, vendor_id bigint, slug string",
    )
    assert rows(M.skip_conflicts(candidates, cat.flavor, ("vendor_id", "slug")), "identifier") == [("a",), ("d",)]
