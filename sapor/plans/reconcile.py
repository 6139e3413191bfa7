"""What vendors publish in their sheets against what the catalog lists of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.operators import sheets as SH
from sapor.operators.misspellings import near_keys
from sapor.plans.sheets import folder_vendors, sheets_to_staging
from sapor.session import work_root
from sapor.sources.catalog import Catalog

MATCH = "match"
SIMILAR = "similar"
SHEET_ONLY = "sheet_only"
CATALOG_ONLY = "catalog_only"

#: A misspelled key has at most two errors, and at most one for every four of its characters.
ERRORS = 2
CHARACTERS_PER_ERROR = 4


def closest_keys(sheet: DataFrame, listed: DataFrame) -> DataFrame:
    """For each sheet key its closest listed key, if one is near enough to be the same product misspelled.

    Both tables hold ``vendor_id`` and ``key``. Different digits tell different products
    ("blend 12" and "blend 13"), so both keys must have the same ones in the same order.
    Of equally close keys the smallest counts.
    """
    group = ["vendor_id", "digits"]
    digits = F.regexp_replace("key", r"[^\p{N}]", "").alias("digits")
    sheet, listed = (keys.select("vendor_id", "key", digits) for keys in (sheet, listed))
    allowed = F.least(F.floor(F.length("key") / CHARACTERS_PER_ERROR), F.lit(ERRORS))
    found = [near_keys(sheet.where(allowed == errors), listed, group, errors) for errors in range(1, ERRORS + 1)]
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    best = pairs.groupBy("vendor_id", F.col("key_a").alias("sheet_key")).agg(F.min(F.struct("distance", "key_b")).alias("best"))
    return best.select("vendor_id", "sheet_key", F.col("best.key_b").alias("catalog_key"))


def reconcile_keys(sheet: DataFrame, masters: DataFrame) -> DataFrame:
    """Each vendor's sheet keys (vendor_id, key) against its master flavors' keys (vendor_id, key, master_id).

    A sheet key is a ``match``, ``similar`` to a master's key that no sheet has, or
    ``sheet_only``; masters' keys that are left over are ``catalog_only``. Several sheet keys
    may be similar to one master key. ``master_id`` is the smallest id with the key.
    Empty and null keys don't count.
    """
    work_root(sheet.sparkSession)
    listed = masters.where("key <> ''").groupBy("vendor_id", "key").agg(F.min("master_id").alias("master_id"))
    published = sheet.where("key <> ''").select("vendor_id", "key").distinct().withColumn("published", F.lit(True))
    keys = published.join(listed, ["vendor_id", "key"], "full").checkpoint()
    matched = keys.where("published and master_id is not null")
    unmatched, free = keys.where("master_id is null"), keys.where("published is null")
    closest = closest_keys(unmatched, free).checkpoint()

    sheet_side = unmatched.select("vendor_id", F.col("key").alias("sheet_key")).join(closest, ["vendor_id", "sheet_key"], "left")
    free = free.select("vendor_id", F.col("key").alias("catalog_key"), "master_id")
    sheet_side = sheet_side.join(free, ["vendor_id", "catalog_key"], "left")
    columns = ["vendor_id", "sheet_key", "catalog_key", "status", "master_id"]
    return (
        matched.select("vendor_id", F.col("key").alias("sheet_key"), F.col("key").alias("catalog_key"), F.lit(MATCH).alias("status"), "master_id")
        .unionByName(sheet_side.withColumn("status", F.when(F.col("catalog_key").isNull(), SHEET_ONLY).otherwise(SIMILAR)).select(columns))
        .unionByName(
            free.join(closest, ["vendor_id", "catalog_key"], "left_anti")
            .select("vendor_id", F.lit(None).cast("string").alias("sheet_key"), "catalog_key", F.lit(CATALOG_ONLY).alias("status"), "master_id")
        )
    )


def reconcile_sheets(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """The products of every master vendor that has a sheet folder, all its folders together, against its master flavors."""
    work_root(lines.sparkSession)
    clean = SH.clean_sheet(SH.sheet_cells(lines)).checkpoint()
    folders = folder_vendors(sheets_to_staging(lines).folders, catalog).checkpoint()
    sheet = SH.combine_sheets(lines, clean).join(folders, "folder").select("vendor_id", F.col("name_key").alias("key"))
    masters = catalog.flavor.join(folders.select("vendor_id").distinct(), "vendor_id", "left_semi")
    return reconcile_keys(sheet, masters.select("vendor_id", SH.name_key("name").alias("key"), F.col("id").alias("master_id")))
