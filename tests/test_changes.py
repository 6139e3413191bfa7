"""Catalog versions that hold only changes, on hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sapor.sources import catalog as C
from tests import feeds
from tests.conftest import rows


def test_change_sets_restore_every_version_and_are_folded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "FOLDED", 2)
    root = str(tmp_path / "catalog")
    names = {1: "A", 2: "B"}
    C.write_catalog(feeds.catalog(spark, flavors=[(i, 1, n, None, 1.0) for i, n in names.items()], flavor_ids=[(1, 2, "a")]), root, "v0")
    wanted = [dict(names)]
    for k in range(1, 5):
        names |= {1: f"A{k}", 10 + k: f"New{k}"}
        wanted.append(dict(names))
        changed = feeds.catalog(spark, flavors=[(1, 1, f"A{k}", None, 1.0), (10 + k, 1, f"New{k}", None, None)], flavor_ids=[(10 + k, 2, f"n{k}")])
        changes = C.Catalog(changed.vendor.selectExpr("*", "'' change"), changed.flavor.selectExpr("*", "'updated' change"), changed.vendor_identifier, changed.flavor_identifier)
        C.write_changes(changes, f"v{k - 1}", root, f"v{k}")
        C.write_changes(changes, f"v{k - 1}", root, f"v{k}")  # a replay changes nothing
    assert C.list_versions(spark, root) == [f"v{k}" for k in range(5)]
    for k, names in enumerate(wanted):
        found = C.read_version(spark, root, f"v{k}")
        assert rows(found.flavor, "id", "name") == sorted(names.items())
        assert found.flavor_identifier.count() == 1 + k
    assert max(len(C._sets(spark, root, f"v{k}")) for k in range(5)) <= 3
    assert spark.read.parquet(f"{C.attempt_path(spark, root, 'v4')}/{C.FLAVOR_TABLE}").count() == 2


def test_a_version_is_read_without_spark_jobs(spark, tmp_path):
    """The hourly ingest reads a version for each hour, so looking up columns in files would add up."""
    root = str(tmp_path / "catalog")
    C.write_catalog(C.empty_catalog(spark), root, "v0")
    none = C.empty_catalog(spark)
    inserted = spark.createDataFrame([(1, 1, "Made up", None, None, "inserted")], "id long, vendor_id long, name string, slug string, density decimal(5,4), change string")
    C.write_changes(C.Catalog(none.vendor.withColumn("change", F.lit("")), inserted, none.vendor_identifier, none.flavor_identifier), "v0", root, "v1")
    spark.sparkContext.setJobGroup("reading", "reading")
    flavors = C.read_version(spark, root, "v1").flavor
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("reading")
    spark.sparkContext.setJobGroup("other", "other")
    assert not jobs
    assert [tuple(r) for r in flavors.collect()] == [(1, 1, "Made up", None, None)]
