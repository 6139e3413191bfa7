"""Strict page scanning, exact literals, page screening and audits."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F

from sapor.functions import json_pages as jp
from sapor.functions.values import density_overflow, staged_density, truthy
from sapor.operators.feed_stats import repeated_feed_records
from sapor.sources import pages as P
from tests.conftest import rows
from tests.feeds import page, pages_df


def test_scan_statuses():
    assert jp.scan_page("")[0] == jp.EMPTY
    assert jp.scan_page("  \n")[0] == jp.EMPTY
    assert jp.scan_page("[]")[:2] == (jp.OK, 0)
    assert jp.scan_page(' [1, {"a": 2}, null] ')[:2] == (jp.OK, 3)
    assert jp.scan_page('{"errors": []}')[0] == jp.NOT_ARRAY
    assert jp.scan_page('"text"')[0] == jp.NOT_ARRAY
    for bad in ['[{"a": 1}', "[1] junk", "[1]]", "[1,]", "<html>502</html>", "[NaN]", "[01]", "[{'a': 1}]", "[1] [2]"]:
        assert jp.scan_page(bad)[0] == jp.MALFORMED, bad


def test_literals_are_kept_as_written():
    status, n, items = jp.scan_page('[{"density": 1.0310, "b": "1.02", "c": true, "d": 1e5, "e": -0.50, "f": "x\\u00e9"}]')
    assert status == jp.OK and n == 1
    rec, raw = items[0]
    assert raw.startswith("{") and raw.endswith("}")
    assert jp.as_literal(rec["density"]) == "1.0310"
    assert jp.as_literal(rec["b"]) == '"1.02"'
    assert jp.as_literal(rec["c"]) == "true"
    assert jp.as_literal(rec["d"]) == "1e5"
    assert jp.as_literal(rec["e"]) == "-0.50"
    assert jp.as_text(rec["f"]) == "xé"
    assert jp.as_text(rec["d"]) == "1e5"


def test_arrays_objects_and_escapes_are_kept_as_written(spark):
    body = r'[{"density": [1, 2], "confirmed": "n\/a", "rejected": { "x" : 1.0 }, "mix_sid": "n\/a", "density": [1,  2]}]'
    df = pages_df(spark, [page("p/atf1.json", None, raw=body)])
    assert rows(P.read_json_pages(df), "mix_sid", "density", "confirmed", "rejected") == [
        ("n/a", "[1,  2]", r'"n\/a"', '{ "x" : 1.0 }')
    ]


def test_deeply_nested_pages_load(spark):
    deep = "[" * 200_000 + "]" * 200_000
    body = '[{"mix_sid": "a", "vendor": {"mix_sid": "v", "x": %s}, "density": %s}, {"mix_sid": "b"}]' % (deep, deep)
    df = pages_df(spark, [page("p/atf1.json", None, raw=body), page("p/atf2.json", None, raw=body[:-9]), page("p/atf3.json", None, raw='{"a": %s}' % deep)])
    assert rows(P.read_json_pages(df), "mix_sid", "vendor_mix_sid", "density") == [("a", "v", deep), ("b", None, None)]
    assert rows(P.screen_pages(df), "page_path", "status") == [
        ("p/atf1.json", "ok"), ("p/atf2.json", "malformed"), ("p/atf3.json", "not_array")
    ]


def test_records_positions_and_fields(spark):
    body = json.dumps([{"mix_sid": "a", "density": 1.5, "vendor": {"mix_sid": 7}}, 5, {"mix_sid": None, "vendor": None}])
    body = body.replace("1.5", "1.5000")
    df = pages_df(spark, [page("p/atf1.json", None, raw=body), page("p/atf2.json", None, raw="[{")])
    got = rows(P.read_json_pages(df), "page_path", "position", "mix_sid", "vendor_mix_sid", "density")
    assert got == [("p/atf1.json", 0, "a", "7", "1.5000"), ("p/atf1.json", 2, None, None, None)]


def test_screen_pages_stop_policy(spark):
    df = pages_df(
        spark,
        [
            page("r/atf1.json", [{"mix_sid": "a"}], download_id=1),
            page("r/atf2.json", None, download_id=1, raw='{"error": 1}'),
            page("r/atf3.json", None, download_id=1, raw="[{"),
            page("r/atf4.json", [{"mix_sid": "b"}], download_id=1),
            page("s/atf1.json", None, download_id=2, raw=""),
        ],
    )
    got = rows(P.screen_pages(df), "page_path", "status", "records", "kept_quarantine", "kept_stop")
    assert got == [
        ("r/atf1.json", "ok", 1, True, True),
        ("r/atf2.json", "not_array", None, False, False),
        ("r/atf3.json", "malformed", None, False, False),
        ("r/atf4.json", "ok", 1, True, False),
        ("s/atf1.json", "empty", None, False, False),
    ]


def test_audit_pages(spark):
    runs = spark.createDataFrame(
        [(1, "flavors", "d/", None, None, 1, 4, 2)],
        "download_id bigint, feed string, landing_dir string, started_at timestamp, finished_at timestamp,"
        " first_page int, pages_requested int, page_size int",
    )
    df = pages_df(
        spark,
        [
            page("d/atf1.json", [{"a": 1}, {"a": 2}], number=1),
            page("d/atf2.json", [{"a": 1}], number=2),
            page("d/atf3.json", None, number=3, raw="oops"),
            page("d/atf9.json", [], number=9),
        ],
    )
    got = rows(P.audit_pages(runs, df), "page_number", "status", "records")
    assert got == [(1, "full", 2), (2, "short", 1), (3, "bad", None), (4, "missing", None)]


def test_truthiness_and_density_rules(spark):
    lits = ["true", "false", "1", "0", "0.0", '"0"', '"false"', '""', "null", None, "[]", "-2"]
    df = spark.createDataFrame([(x,) for x in lits], "v string")
    got = dict(df.select("v", truthy("v").alias("t")).collect())
    assert [got[x] for x in lits] == [True, False, True, False, False, True, True, False, False, False, True, True]

    dens = ["1.00005", "9.99995", "9.9999", '" 1.02 "', '"abc"', "true", "-10", "1e-3"]
    df = spark.createDataFrame([(x,) for x in dens], "v string")
    out = {r["v"]: (r["o"], r["d"]) for r in df.select("v", density_overflow("v").alias("o"), staged_density("v").alias("d")).collect()}
    assert str(out["1.00005"][1]) == "1.0001" and out["1.00005"][0] is False
    assert out["9.99995"][0] is True and out["9.99995"][1] is None
    assert str(out["9.9999"][1]) == "9.9999"
    assert str(out['" 1.02 "'][1]) == "1.0200"
    assert out['"abc"'] == (False, None)
    assert out["-10"][0] is True
    assert str(out["1e-3"][1]) == "0.0010"


def test_vendor_ids_are_integers_only(spark):
    body = json.dumps([{"id": 5, "mix_sid": "a"}, {"id": "6", "mix_sid": "b"}, {"mix_sid": "c"}, {"id": 7.5, "mix_sid": "d"}])
    df = pages_df(spark, [page("v/vendors1.json", None, feed="vendors", raw=body)])
    got = rows(P.read_vendor_pages(df).select("mix_sid", "id"))
    assert got == [("a", 5), ("b", None), ("c", None), ("d", None)]
    assert P.read_vendor_pages(df).where(F.col("landed_at").isNull()).count() == 0


def test_repeated_records_and_their_versions(spark):
    a, b = {"mix_sid": "a", "name": "Plum"}, {"mix_sid": "b", "density": 1.0}
    df = pages_df(spark, [
        page("p/atf1.json", [a, a, b, {"mix_sid": "once"}, {"name": "no id"}, {"name": "no id"}]),
        page("p/atf2.json", [a, {"mix_sid": "b", "density": 1.5}]),
    ])
    got = rows(repeated_feed_records(P.read_json_pages(df)), "mix_sid", "copies", "pages", "versions", "differ")
    assert got == [("a", 3, 2, 1, False), ("b", 2, 2, 2, True)]


def test_cut_pages_give_their_complete_records(spark):
    """Made-up pages: one cut at every place gives exactly the records that end before the cut."""
    from sapor.functions.page_fields import salvage_pages

    body = '[{"mix_sid": "a", "name": "x}]", "v": {"k": [1]}} , 7, {"mix_sid": 2, "name": null},{"name": "z"}]'
    ends = [body.index(" , 7"), body.index(',{"name": "z"}'), len(body) - 1]
    cut = [page(f"p{k:03d}", None, raw=body[:k]) for k in range(1, len(body))]
    cut += [page("html", None, raw="<html>}"), page("whole", None, raw=body), page("more", None, raw=body + "}"), page("object", None, raw='{"a": {}')]
    got: dict[str, list] = {}
    for r in salvage_pages(pages_df(spark, cut)).orderBy("page_path", "position").collect():
        got.setdefault(r.page_path, []).append((r.position, r.mix_sid, r.name, r.record))
    records = [(0, "a", "x}]", body[1 : ends[0]]), (2, "2", None, '{"mix_sid": 2, "name": null}'), (3, None, "z", '{"name": "z"}')]
    for k in range(1, len(body)):
        assert got.get(f"p{k:03d}", []) == [r for r, end in zip(records, ends) if end <= k]
    assert got["more"] == records and not {"html", "whole", "object"} & got.keys()


def test_field_profile_tells_types_apart(spark):
    from sapor.functions.page_fields import profile_feed_fields

    made = [
        page("p1", None, minutes=5, raw='[{"a": 1, "v": {"a": "x", "w": {"deep": 1}}}, {"a": "1", "v": []}, 3]'),
        page("p2", None, minutes=1, raw='[{"a": 2.0, "\\u0061b": null, "c": true}]'),
        page("p3", None, raw='[{"a": 1}'),
    ]
    got = {(r.field, r.type): (r.records, r.first_landed_at.minute, r.last_landed_at.minute) for r in profile_feed_fields(pages_df(spark, made)).collect()}
    assert got == {
        ("a", "number"): (2, 1, 5), ("a", "string"): (1, 5, 5), ("v", "object"): (1, 5, 5), ("v", "array"): (1, 5, 5),
        ("v.a", "string"): (1, 5, 5), ("v.w", "object"): (1, 5, 5), ("ab", "null"): (1, 1, 1), ("c", "boolean"): (1, 1, 1),
    }


def test_pages_are_scanned_a_few_at_a_time():
    """Made-up pages, some null or empty: no slice holds much more than is handed on at once, and none is lost."""
    bodies = [None, "", "[" + " " * (jp.HANDED_ON // 3) + "]", None, *["[{}]"] * 5] * 4
    batch = pa.RecordBatch.from_pydict({"page_path": [str(k) for k in range(len(bodies))], "body": pa.array(bodies, pa.string())})
    slices = [(part.column("page_path").to_pylist(), list(found)) for part, found in jp.page_slices(batch)]
    assert [x for _, found in slices for x in found] == bodies
    assert [x for paths, _ in slices for x in paths] == batch.column("page_path").to_pylist()
    assert len(slices) > 1 and all(sum(len(x or "") for x in found[:-1]) < jp.HANDED_ON for _, found in slices)


def test_python_gets_pages_a_few_at_a_time(spark):
    """Twelve pages of 1 MB in one partition; a limit that the session has already is kept."""

    def largest_batch(session):
        pages = session.range(0, 12, 1, 1).select(F.concat(F.lit("["), F.repeat(F.lit(" "), 1_000_000), F.lit("]")).alias("body"))
        assert jp.page_status(pages).where("status = 'ok'").count() == 12
        return pages.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").groupBy().max().first()[0]

    own = spark.newSession()
    own.conf.set(jp.BATCH_BYTES, "100m")
    assert largest_batch(own) > 12_000_000
    assert largest_batch(spark.newSession()) < 2 * jp.HANDED_ON


def test_other_page_scans_get_pages_a_few_at_a_time(spark):
    """A session without a limit of its own gets the small one from every scan of pages."""
    from sapor.functions.page_fields import profile_feed_fields, salvage_pages

    for scan in (salvage_pages, profile_feed_fields):
        own = spark.newSession()
        scan(pages_df(own, [page("p1", None, raw='[{"a": 1}]')]))
        assert own.conf.get(jp.BATCH_BYTES) == str(jp.HANDED_ON)
