"""Merging duplicate master rows into one survivor each.

Vendors with equal name and code become one, then flavors that are probably one
product. Everything that pointed at a replaced row follows through a redirect table
from each replaced id to the surviving one, so no link is lost and later loads
find a single row for each natural key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.operators.clusters import master_record_clusters
from sapor.session import work_root
from sapor.sources.catalog import Catalog

VENDOR, FLAVOR = "vendor", "flavor"


@dataclass
class Consolidated:
    catalog: Catalog  # the four tables with survivors only
    flavors: DataFrame  # the surviving flavors, with ``merged_ids``, all prior ids that each stands for
    redirects: DataFrame  # (entity, old_id, new_id) for every replaced row


def vendor_redirects(vendors: DataFrame) -> DataFrame:
    """(old_id, new_id) for vendors that repeat a smaller id's name and code; a null part never matches."""
    named = vendors.where("name is not null and code is not null")
    first = named.groupBy("name", "code").agg(F.min("id").alias("new_id"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    return named.join(first, ["name", "code"]).where("id <> new_id").select(F.col("id").alias("old_id"), "new_id")


def redirect(rows: DataFrame, column: str, redirects: DataFrame) -> DataFrame:
    """``rows`` with every replaced id in ``column`` made the surviving one."""
    moved = redirects.select(F.col("old_id").alias(column), F.col("new_id").alias("_new_id"))
    return rows.join(moved, column, "left").withColumn(column, F.coalesce("_new_id", column)).select(*rows.columns)


def merge_rows(rows: DataFrame, redirects: DataFrame, filled: tuple[str, ...]) -> DataFrame:
    """One row for each surviving id, with ``merged_ids``.

    Columns in ``filled`` come from the smallest id that has a value there, the others
    from the survivor itself.
    """
    moved = redirects.select(F.col("old_id").alias("id"), F.col("new_id").alias("_new_id"))
    placed = rows.join(moved, "id", "left").withColumn("_new_id", F.coalesce("_new_id", "id"))
    kept = [c for c in rows.columns if c != "id" and c not in filled]
    return (
        placed.groupBy(F.col("_new_id").alias("_id"))
        .agg(
            *(F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in filled),
            *(F.min_by(c, "id").alias(c) for c in kept),
            F.array_sort(F.collect_list("id")).alias("merged_ids"),
        )
        .withColumnRenamed("_id", "id")
        .select(*rows.columns, "merged_ids")
    )


def consolidate_catalog(catalog: Catalog) -> Consolidated:
    """Merges the duplicates of ``catalog``: vendors first, then flavors as their vendors stand afterwards."""
    catalog = catalog.conformed()
    work_root(catalog.vendor.sparkSession)
    vendors = vendor_redirects(catalog.vendor).checkpoint()
    flavor = redirect(catalog.flavor, "vendor_id", vendors).checkpoint()
    clusters = master_record_clusters(flavor, catalog.flavor_identifier)
    flavors = clusters.where("id <> cluster_id").select(F.col("id").alias("old_id"), F.col("cluster_id").alias("new_id")).checkpoint()
    merged = merge_rows(flavor, flavors, ("name", "slug", "density")).checkpoint()
    after = Catalog(
        merge_rows(catalog.vendor, vendors, ("slug",)).drop("merged_ids"),
        merged.drop("merged_ids"),
        redirect(catalog.vendor_identifier, "vendor_id", vendors).distinct(),
        redirect(catalog.flavor_identifier, "flavor_id", flavors).distinct(),
    )
    redirects = vendors.select(F.lit(VENDOR).alias("entity"), "*").unionByName(flavors.select(F.lit(FLAVOR).alias("entity"), "*"))
    return Consolidated(after, merged, redirects)
