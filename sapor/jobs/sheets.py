"""Sheet jobs over a folder of tables holding ``sheet_lines`` (and the prior catalog where needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapor.operators import categories as C
from sapor.operators import sheets as SH
from sapor.plans import enrich as EN
from sapor.plans import reconcile as RC
from sapor.plans import sheets as PS
from sapor.session import new_work_dir
from sapor.sources import sheets as SS
from sapor.sources.catalog import catalog_from_folder, write_catalog
from sapor.tables import Tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).sheet_lines


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.clean_sheet(SH.sheet_cells(_lines(spark, tables_dir)))


def read_delimited_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.read_delimited_sheets(_lines(spark, tables_dir))


def read_pipe_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.read_pipe_sheets(_lines(spark, tables_dir))


def read_scrape_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.read_scrape_logs(_lines(spark, tables_dir))


def clean_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def standardize_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.standardize_ranges(_clean(spark, tables_dir))


def standardize_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.standardize_readings(_clean(spark, tables_dir))


def find_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.find_key_conflicts(_clean(spark, tables_dir))


def combine_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return SH.combine_sheets(lines, SH.clean_sheet(SH.sheet_cells(lines)))


def fuzzy_sheet_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.fuzzy_sheet_matches(combine_sheets(spark, tables_dir))


def vendor_directory_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = SS.read_pipe_sheets(_lines(spark, tables_dir))
    vendors = catalog_from_folder(spark, tables_dir).vendor
    return SH.vendor_directory_check(SH.directory_rows(cells), vendors)


def sheets_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged vendor and flavor rows from the sheets, stacked with an ``entity`` column."""
    st = PS.sheets_to_staging(_lines(spark, tables_dir))
    v = st.vendors.select(
        F.lit("vendor").alias("entity"), "folder", "identifier", F.lit(None).cast("string").alias("vendor_identifier"),
        "name", "slug", "code", F.lit(None).cast("string").alias("density"),
    )
    f = st.flavors.select(
        F.lit("flavor").alias("entity"), "folder", "identifier", "vendor_identifier", "name", "slug",
        F.lit(None).cast("string").alias("code"), "density",
    )
    return v.unionByName(f)


def sheets_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the sheets into the prior catalog under their own data supplier; writes the new catalog version."""
    st = PS.sheets_to_staging(_lines(spark, tables_dir))
    outcomes, after = PS.sheets_to_catalog(st, catalog_from_folder(spark, tables_dir))
    write_catalog(after, new_work_dir(spark, "sheet_catalog"), "v00000001")
    return outcomes


def gravity_vs_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = PS.sheets_to_staging(_lines(spark, tables_dir))
    return PS.gravity_vs_density(st, catalog_from_folder(spark, tables_dir))


def enrich_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sheets say about each master flavor; the result is also written as a table."""
    out = new_work_dir(spark, "enriched_catalog")
    EN.enrich_catalog(_lines(spark, tables_dir), catalog_from_folder(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def reconcile_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products of a vendor's sheets are in the catalog, new, no longer listed or misspelled."""
    return RC.reconcile_sheets(_lines(spark, tables_dir), catalog_from_folder(spark, tables_dir))


def _category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir).where(SS.file_name("path") == "use_rates.csv")
    clean = SH.clean_sheet(SS.read_delimited_sheets(lines))
    return clean.groupBy("path", "line_no").agg(
        F.max(F.when(F.col("column") == "name", F.col("value"))).alias("name"),
        F.max(F.when(F.col("column") == "flavor_category", F.col("value"))).alias("label"),
    ).withColumn("folder", SS.folder_of("path"))


def infer_flavor_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _category_rows(spark, tables_dir)
    model = C.train(rows.where(F.col("label").isNotNull()))
    targets = rows.where(F.col("label").isNull() & F.col("name").isNotNull())
    return C.predict(model, targets).select("path", "line_no", "name", "category")


def category_holdout_accuracy(spark: SparkSession, tables_dir: str) -> float:
    """Accuracy on the labeled lines of the fixed hold-out bucket, training on the others."""
    labeled = _category_rows(spark, tables_dir).where(F.col("label").isNotNull())
    held = C.holdout_bucket()
    model = C.train(labeled.where(~held))
    test = labeled.where(held)
    pred = C.predict(model, test.select("path", "line_no", "folder", "name"))
    row = pred.join(test.select("path", "line_no", "label"), ["path", "line_no"]).agg(
        F.avg((F.col("category") == F.col("label")).cast("double")).alias("acc")
    ).first()
    return float(row["acc"]) if row and row["acc"] is not None else float("nan")
