"""Approximate queries within their stated error, and misspelling pairs against brute force, on the sf0.01 tables."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import functions as F

from sapor.functions.values import density_double
from sapor.jobs import catalog, sheets
from sapor.operators import staging as S
from sapor.sources import pages as P
from sapor.tables import Tables
from tests.test_sheets import _levenshtein


def test_distinct_identifiers_within_five_percent(spark, sf001):
    got = {r["download_id"]: r["distinct_ids"] for r in catalog.approx_distinct_identifiers(spark, sf001).collect()}
    recs = P.flavor_records(Tables(spark, sf001).feed_pages).where(F.col("mix_sid").isNotNull())
    exact = {r["download_id"]: r["n"] for r in recs.groupBy("download_id").agg(F.count_distinct("mix_sid").alias("n")).collect()}
    exact[None] = recs.select("mix_sid").distinct().count()
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_density_quantiles_within_rank_error(spark, sf001):
    got = {r["vendor_mix_sid"]: r for r in catalog.approx_density_quantiles(spark, sf001).collect()}
    acc = S.filter_accepted(P.flavor_records(Tables(spark, sf001).feed_pages)).where("accepted")
    vals = acc.select("vendor_mix_sid", density_double("density").alias("d")).where((F.col("d") >= 0) & (F.col("d") < 10))
    groups = {}
    for r in vals.collect():
        groups.setdefault(r["vendor_mix_sid"], []).append(r["d"])
    assert set(got) == set(groups)
    for key, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert got[key]["n"] == n
        e = math.ceil(0.01 * n)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            r = max(1, math.ceil(q * n))
            lo, hi = xs[max(1, r - e) - 1], xs[min(n, r + e) - 1]
            assert lo <= got[key][col] <= hi, (key, col)


def test_fuzzy_matches_equal_brute_force_on_real_keys(spark, sf001):
    keys = sheets.combine_sheets(spark, sf001).select("folder", "name_key").collect()
    by_folder = {}
    for r in keys:
        by_folder.setdefault(r["folder"], set()).add(r["name_key"])
    expected = set()
    for folder, ks in by_folder.items():
        long_keys = sorted(k for k in ks if len(k) >= 6)
        for a, b in itertools.combinations(long_keys, 2):
            if abs(len(a) - len(b)) <= 2:
                d = _levenshtein(a, b)
                if d <= 2:
                    expected.add((folder, a, b, d))
    got = {tuple(r) for r in sheets.fuzzy_sheet_matches(spark, sf001).collect()}
    assert got == expected
