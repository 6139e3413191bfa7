"""What vendors' sheets say about the products in the catalog.

Each sheet line that names a product describes the master flavors of its vendor with
the same forgiving name key. A product has many lines, and each fact comes from the
first of them that gives it, so the facts of one flavor may stem from several lines.
All facts are settled in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sapor.operators import sheets as SH
from sapor.plans.sheets import folder_vendors, sheets_to_staging
from sapor.session import work_root
from sapor.sources.catalog import Catalog
from sapor.sources.sheets import folder_of

#: The columns of cleaned sheets that each fact is taken from, as text.
TEXT_FACTS = {
    "category": ("flavor_category",),
    "description": ("description",),
    "part": ("part", "general_sku"),
    "natural_diacetyl_ppm": ("natural_diacetyl_ppm",),
    "acetyl_propionyl_ppm": ("acetyl_propionyl_ppm",),
    "acetoin_ppm": ("acetoin_ppm",),
}
USE_RATES = ("recommended_use_rate", "usage_rate")
FLASH_POINTS = ("flash_point", "fp_f")


def sheet_facts(clean: DataFrame) -> DataFrame:
    """(path, line_no, fact, text, low, high) for every cleaned cell that gives a fact.

    A use rate has its range in ``low`` and ``high``, an exact flash point its number in ``low``.
    """
    nothing, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    of_column = F.coalesce(*(F.when(F.col("column").isin(*columns), fact) for fact, columns in TEXT_FACTS.items()))
    texts = clean.where("value is not null").select("path", "line_no", of_column.alias("fact"), F.col("value").alias("text"), number.alias("low"), number.alias("high"))
    rates = SH.standardize_ranges(clean).where(F.col("column").isin(*USE_RATES) & F.col("parsed"))
    rates = rates.select("path", "line_no", F.lit("use").alias("fact"), nothing.alias("text"), "low", "high")
    flash = SH.standardize_readings(clean).where(F.col("column").isin(*FLASH_POINTS) & (F.col("status") == "exact"))
    flash = flash.select("path", "line_no", F.lit("flash_point").alias("fact"), nothing.alias("text"), F.col("reading").alias("low"), number.alias("high"))
    return texts.where("fact is not null").unionByName(rates).unionByName(flash)


def enrich_catalog(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """One row for each master flavor that a sheet line describes, with its facts; null where no line gives one."""
    work_root(lines.sparkSession)
    clean = SH.clean_sheet(SH.sheet_cells(lines)).checkpoint()
    named = clean.where("col = 0 and value is not null").select("path", "line_no", folder_of("path").alias("folder"), SH.name_key("value").alias("name_key"))
    described = named.where("name_key <> ''").join(folder_vendors(sheets_to_staging(lines).folders, catalog), "folder").select("path", "line_no", "vendor_id", "name_key")
    # Lines without any fact describe a product too.
    facts = described.join(sheet_facts(clean), ["path", "line_no"], "left")

    def first(fact: str, value: str) -> Column:
        return F.min_by(value, F.when(F.col("fact") == fact, F.struct("path", "line_no", "text", "low")))

    products = facts.groupBy("vendor_id", "name_key").agg(
        *(first(fact, "text").alias(fact) for fact in TEXT_FACTS),
        first("use", "low").alias("use_low"),
        first("use", "high").alias("use_high"),
        first("flash_point", "low").alias("flash_point"),
    )
    masters = catalog.flavor.where("name is not null").select("id", "vendor_id", "name", SH.name_key("name").alias("name_key"))
    return masters.join(products, ["vendor_id", "name_key"]).select(
        "id", "vendor_id", "name", "category", "description", "part", "use_low", "use_high", "flash_point", "natural_diacetyl_ppm", "acetyl_propionyl_ppm", "acetoin_ppm"
    )
