"""Vendor sheets into the catalog.

Each vendor folder's sheets are combined on the forgiving name key, the folder
is tied to its company in the companies directory (by the folder's name, which
is the company name as a slug plus a suffix), and the result is staged in the
same shapes as the feed so that the same validation and merges load it, under
a data supplier of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sapor.functions.values import staged_density
from sapor.operators import merge as M
from sapor.operators import sheets as SH
from sapor.operators import staging as S
from sapor.sources.catalog import Catalog
from sapor.sources.sheets import file_name, folder_of

SHEET_SUPPLIER = 4


def slugify(text) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.regexp_replace(F.lower(t), r"[^\p{L}\p{N}]+", "-"), r"^-+|-+$", "")


def folder_slug(folder) -> Column:
    """``sheets/orvane-flavor-house-1d2mlz0000`` gives ``orvane-flavor-house``."""
    f = F.col(folder) if isinstance(folder, str) else folder
    return F.regexp_replace(F.regexp_extract(f, r"([^/]*)$", 1), r"-[0-9a-z]+$", "")


@dataclass
class SheetStaging:
    vendors: DataFrame  # staged vendor shape, plus folder
    flavors: DataFrame  # staged flavor shape, plus folder and name_key
    folders: DataFrame  # folder, identifier (vendor), name, code


def sheets_to_staging(lines: DataFrame) -> SheetStaging:
    """Staged vendors (one per folder tied to a directory row) and flavors (one per folder and name key).

    Flavor identifier = vendor code, ``:``, name key; gravity is taken as density
    (as a JSON number literal, so the feed's density rules apply unchanged).
    """
    cells = SH.sheet_cells(lines)
    clean = SH.clean_sheet(cells)
    directory = SH.directory_rows(cells).where(F.col("name").isNotNull())
    company = directory.select(
        slugify("name").alias("slug"),
        "name",
        F.col("abbreviation").alias("code"),
        "path",
        "line_no",
    )
    first_company = company.groupBy("slug").agg(F.min(F.struct("path", "line_no", "name", "code")).alias("c")).select(
        "slug", "c.name", "c.code", F.col("c.path").alias("page_path"), F.col("c.line_no").alias("position")
    )
    vendor_folders = (
        lines.where(~file_name("path").startswith(SH.DIRECTORY_PREFIX))
        .select(folder_of("path").alias("folder"))
        .distinct()
        .withColumn("slug", folder_slug("folder"))
    )
    folders = vendor_folders.join(first_company, "slug").select(
        "folder", F.col("code").alias("identifier"), "name", "slug", "code", "page_path", "position"
    )
    vendors = folders.select("folder", "identifier", "name", "slug", "code", "page_path", "position")

    combined = SH.combine_sheets(lines, clean)
    gravity = (
        clean.where(F.col("column").isin(*SH.GRAVITY_COLUMNS) & F.col("value").rlike(r"^-?[0-9]+(\.[0-9]+)?$"))
        .join(clean.where(F.col("col") == 0).select("path", "line_no", F.col("value").alias("name")), ["path", "line_no"])
        .select(folder_of("path").alias("folder"), SH.name_key("name").alias("name_key"), "path", "line_no", "value")
        .groupBy("folder", "name_key")
        .agg(F.min(F.struct("path", "line_no", "value")).alias("g"))
        .select("folder", "name_key", F.col("g.value").alias("density"))
    )
    flavors = (
        combined.join(folders.select("folder", F.col("identifier").alias("vendor_identifier")), "folder")
        .join(gravity, ["folder", "name_key"], "left")
        .select(
            "folder",
            "name_key",
            F.col("folder").alias("page_path"),
            F.lit(None).cast("int").alias("position"),
            F.concat_ws(":", "vendor_identifier", "name_key").alias("identifier"),
            "vendor_identifier",
            F.trim(F.regexp_replace("name", r"\*\*", "")).alias("name"),
            F.regexp_replace("name_key", " ", "-").alias("slug"),
            "density",
        )
    )
    return SheetStaging(vendors, flavors, folders)


def sheets_to_catalog(staging: SheetStaging, catalog: Catalog, supplier_id: int = SHEET_SUPPLIER) -> tuple[DataFrame, Catalog]:
    """Loads staged sheet rows through the vendor and flavor merges; returns outcomes and the catalog after."""
    from sapor.session import work_root

    catalog = catalog.conformed()
    work_root(staging.vendors.sparkSession)
    # The staged rows come from the whole sheet pipeline and are read by every later step: materialize them once.
    sv = staging.vendors.checkpoint(eager=True)
    sf = staging.flavors.withColumn("position", F.lit(0)).checkpoint(eager=True)
    type_errors = S.enforce_types(sv, sf.withColumn("page_path", F.col("identifier")))
    keys = S.check_keys(sv, sf.withColumn("page_path", F.col("identifier")))
    bad_v = type_errors.unionByName(keys.select("entity", "page_path", "position", "identifier", F.array("problem").alias("reasons")))
    bad_ids = bad_v.select("entity", "identifier").distinct()
    bad_ids = bad_ids.checkpoint(eager=True)
    valid_v = sv.join(bad_ids.where(F.col("entity") == S.VENDOR).select("identifier"), "identifier", "left_anti")
    valid_f = sf.join(bad_ids.where(F.col("entity") == S.FLAVOR).select("identifier"), "identifier", "left_anti")

    vendors = M.merge(M.VENDOR_SPEC, valid_v, catalog.vendor, catalog.vendor_identifier, supplier_id)
    resolved = M.resolve_foreign_key(valid_f.withColumn("density", staged_density("density")), vendors.crosswalk, supplier_id)
    flavors = M.merge(
        M.FLAVOR_SPEC,
        resolved.where(F.col("vendor_id").isNotNull()).withColumn("page_path", F.col("identifier")),
        catalog.flavor,
        catalog.flavor_identifier,
        supplier_id,
    )
    orphans = resolved.where(F.col("vendor_id").isNull()).select(
        F.lit(S.FLAVOR).alias("entity"), "identifier", F.lit(M.ORPHAN).alias("outcome"), F.lit(None).cast("bigint").alias("master_id")
    )
    invalid = bad_ids.select("entity", "identifier", F.lit(M.INVALID).alias("outcome"), F.lit(None).cast("bigint").alias("master_id"))
    outcomes = (
        vendors.decisions.select(F.lit(S.VENDOR).alias("entity"), "identifier", "outcome", "master_id")
        .unionByName(flavors.decisions.select(F.lit(S.FLAVOR).alias("entity"), "identifier", "outcome", "master_id"))
        .unionByName(orphans)
        .unionByName(invalid)
    )
    after = Catalog(vendors.master, flavors.master, vendors.crosswalk, flavors.crosswalk)
    return outcomes, after


def folder_vendors(folders: DataFrame, catalog: Catalog) -> DataFrame:
    """(folder, vendor_id): the master vendor with the name and code that the directory gives for a folder's company."""
    vendors = catalog.vendor.where(F.col("name").isNotNull() & F.col("code").isNotNull())
    vendor_ids = vendors.groupBy("name", "code").agg(F.min("id").alias("vendor_id"))
    return folders.join(vendor_ids, ["name", "code"]).select("folder", "vendor_id")


def gravity_vs_density(staging: SheetStaging, catalog: Catalog, tolerance: float = 0.02) -> DataFrame:
    """Sheet gravity against the density of the master flavor of the same vendor and name key.

    The folder's vendor is the master vendor with the directory's name and
    code; master flavors match on the same forgiving name key. ``disagree``
    flags an absolute difference above ``tolerance``.
    """
    folders = folder_vendors(staging.folders, catalog)
    sheet = staging.flavors.where(F.col("density").isNotNull()).select(
        "folder", "name_key", F.col("density").cast("double").alias("gravity")
    )
    masters = catalog.flavor.where(F.col("name").isNotNull()).select(
        F.col("id").alias("flavor_id"), "vendor_id", SH.name_key("name").alias("name_key"), F.col("density").cast("double").alias("density")
    )
    diff = F.abs(F.col("gravity") - F.col("density"))
    return (
        sheet.join(folders, "folder")
        .join(masters, ["vendor_id", "name_key"])
        .select(
            "folder",
            "vendor_id",
            "flavor_id",
            "name_key",
            "gravity",
            "density",
            diff.alias("difference"),
            F.coalesce(diff > F.lit(tolerance), F.lit(False)).alias("disagree"),
        )
    )
