"""Catalog checks and feed analytics over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapor.operators import bridge as B
from sapor.operators import clusters as CL
from sapor.operators import consolidate as CO
from sapor.operators import feed_stats as FS
from sapor.operators import history as H
from sapor.operators import quality as Q
from sapor.operators import staging as S
from sapor.plans import load as L
from sapor.plans import rerun as R
from sapor.session import new_work_dir
from sapor.sources import pages as P
from sapor.sources.catalog import Catalog, catalog_from_folder, write_catalog
from sapor.tables import Tables

SUPPLIER = L.FEED_SUPPLIER


def _catalog(spark: SparkSession, tables_dir: str):
    return catalog_from_folder(spark, tables_dir)


def _flavor_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flavor_records(Tables(spark, tables_dir).feed_pages)


def catalog_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.catalog_integrity_check(_catalog(spark, tables_dir))


def crosswalk_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.crosswalk_coverage(_catalog(spark, tables_dir))


def master_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.master_key_collisions(_catalog(spark, tables_dir))


def identifier_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.identifier_conflicts(_catalog(spark, tables_dir))


def master_record_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _catalog(spark, tables_dir)
    return CL.master_record_clusters(cat.flavor, cat.flavor_identifier)


def catalog_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _catalog(spark, tables_dir)
    res = L.load_pages(Tables(spark, tables_dir).feed_pages, cat)
    return Q.catalog_diff(cat.flavor, res.catalog.flavor)


def rerun_to_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rerun_to_fixpoint(Tables(spark, tables_dir).feed_pages, _catalog(spark, tables_dir), new_work_dir(spark, "fixpoint"))


def latest_record_per_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FS.latest_record_per_identifier(_flavor_records(spark, tables_dir))


def repeated_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FS.repeated_feed_records(_flavor_records(spark, tables_dir))


def vendor_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FS.vendor_changes(P.vendor_records(Tables(spark, tables_dir).feed_pages))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FS.name_variants(S.filter_accepted(_flavor_records(spark, tables_dir)))


def vendor_flavor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FS.vendor_flavor_summary(S.filter_accepted(_flavor_records(spark, tables_dir)))


def approx_distinct_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FS.approx_distinct_identifiers(_flavor_records(spark, tables_dir))


def approx_density_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FS.approx_density_quantiles(S.filter_accepted(_flavor_records(spark, tables_dir)))


def heavy_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FS.heavy_vendors(_flavor_records(spark, tables_dir))


def rejected_but_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    flavors = S.filter_accepted(_flavor_records(spark, tables_dir))
    return FS.rejected_but_listed(flavors, _catalog(spark, tables_dir).flavor_identifier, SUPPLIER)


def unseen_catalog_flavors(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _catalog(spark, tables_dir)
    return FS.unseen_catalog_flavors(_flavor_records(spark, tables_dir), cat.flavor, cat.flavor_identifier, SUPPLIER)


def flavor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.flavor_history(_flavor_records(spark, tables_dir))


def bridge_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges each pair of external ids that records hold; writes a catalog version whose crosswalks have the added links."""
    work = new_work_dir(spark, "bridged_catalog")
    catalog = _catalog(spark, tables_dir)
    pairs = P.identifier_pairs(Tables(spark, tables_dir).feed_pages).distinct().checkpoint()
    vendor = B.bridge_crosswalk(pairs.where("entity = 'vendor'"), catalog.vendor_identifier, "vendor_id")
    flavor = B.bridge_crosswalk(pairs.where("entity = 'flavor'"), catalog.flavor_identifier, "flavor_id")
    write_catalog(Catalog(catalog.vendor, catalog.flavor, vendor.crosswalk, flavor.crosswalk), work, "v00000001")
    judged = vendor.pairs.withColumn("entity", F.lit("vendor")).unionByName(flavor.pairs.withColumn("entity", F.lit("flavor")))
    return judged.select("entity", "api_id", "mix_sid", "api_master", "feed_master", "status")


def consolidate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges duplicate master rows; writes the new catalog version together with the table of redirected ids."""
    done = CO.consolidate_catalog(_catalog(spark, tables_dir))
    write_catalog(done.catalog, new_work_dir(spark, "consolidated_catalog"), "v00000001", extras={"redirects": done.redirects})
    return done.flavors
