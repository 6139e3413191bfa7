"""Checks on the catalog and its crosswalks: broken references, repeats, coverage and key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.sources.catalog import Catalog

VENDOR = "vendor"
FLAVOR = "flavor"

_BOTH_CROSSWALKS = """
  SELECT 'vendor' AS entity, vendor_id AS master_id, data_supplier_id, identifier FROM vendor_identifier
  UNION ALL
  SELECT 'flavor' AS entity, flavor_id AS master_id, data_supplier_id, identifier FROM flavor_identifier
"""

# Reference SQL (DuckDB, tables as views under their names) for the checks below.
CATALOG_INTEGRITY_CHECK_SQL = f"""
WITH x AS ({_BOTH_CROSSWALKS})
SELECT DISTINCT 'dangling_link' AS "check", entity, master_id AS id, data_supplier_id, identifier,
       CAST(NULL AS BIGINT) AS copies
FROM x
WHERE (entity = 'vendor' AND master_id NOT IN (SELECT id FROM catalog_vendor))
   OR (entity = 'flavor' AND master_id NOT IN (SELECT id FROM catalog_flavor))
UNION ALL
SELECT 'repeated_link', entity, master_id, data_supplier_id, identifier, CAST(count(*) AS BIGINT)
FROM x GROUP BY entity, master_id, data_supplier_id, identifier HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'missing_vendor', 'flavor', id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT)
FROM catalog_flavor WHERE vendor_id NOT IN (SELECT id FROM catalog_vendor)
"""

CROSSWALK_COVERAGE_SQL = f"""
WITH x AS ({_BOTH_CROSSWALKS}),
m AS (SELECT DISTINCT 'vendor' AS entity, id FROM catalog_vendor UNION ALL SELECT DISTINCT 'flavor', id FROM catalog_flavor),
n AS (SELECT 'vendor' AS entity, count(*) AS masters FROM catalog_vendor
      UNION ALL SELECT 'flavor', count(*) FROM catalog_flavor)
SELECT x.entity, x.data_supplier_id,
       CAST(count(*) AS BIGINT) AS link_rows,
       CAST(count(DISTINCT x.identifier) AS BIGINT) AS distinct_identifiers,
       CAST(count(DISTINCT CASE WHEN m.id IS NOT NULL THEN x.master_id END) AS BIGINT) AS linked_masters,
       CAST(count(DISTINCT CASE WHEN m.id IS NOT NULL THEN x.master_id END) AS DOUBLE) / max(n.masters) AS share
FROM x
LEFT JOIN m ON m.entity = x.entity AND m.id = x.master_id
JOIN n ON n.entity = x.entity
GROUP BY x.entity, x.data_supplier_id
"""

MASTER_KEY_COLLISIONS_SQL = """
SELECT 'vendor' AS entity, CAST(NULL AS BIGINT) AS vendor_id, name, code, CAST(count(*) AS BIGINT) AS n,
       list_sort(list(id)) AS ids
FROM catalog_vendor WHERE name IS NOT NULL AND code IS NOT NULL
GROUP BY name, code HAVING count(*) > 1
UNION ALL
SELECT 'flavor', vendor_id, name, CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT), list_sort(list(id))
FROM catalog_flavor WHERE vendor_id IS NOT NULL AND name IS NOT NULL
GROUP BY vendor_id, name HAVING count(*) > 1
"""

IDENTIFIER_CONFLICTS_SQL = f"""
WITH x AS (SELECT DISTINCT * FROM ({_BOTH_CROSSWALKS}))
SELECT entity, 'one_to_many' AS kind, data_supplier_id, identifier, CAST(NULL AS BIGINT) AS master_id,
       CAST(count(DISTINCT master_id) AS BIGINT) AS n
FROM x GROUP BY entity, data_supplier_id, identifier HAVING count(DISTINCT master_id) > 1
UNION ALL
SELECT entity, 'many_to_one', data_supplier_id, CAST(NULL AS VARCHAR), master_id, CAST(count(DISTINCT identifier) AS BIGINT)
FROM x GROUP BY entity, data_supplier_id, master_id HAVING count(DISTINCT identifier) > 1
"""


def _xwalks(catalog: Catalog) -> list[tuple[str, DataFrame, DataFrame]]:
    """(entity, crosswalk as master_id/data_supplier_id/identifier, master) pairs."""
    v = catalog.vendor_identifier.select(F.col("vendor_id").alias("master_id"), "data_supplier_id", "identifier")
    f = catalog.flavor_identifier.select(F.col("flavor_id").alias("master_id"), "data_supplier_id", "identifier")
    return [(VENDOR, v, catalog.vendor), (FLAVOR, f, catalog.flavor)]


def catalog_integrity_check(catalog: Catalog) -> DataFrame:
    """Dangling links, flavors of unknown vendors, and exactly repeated link rows."""
    cols = ["check", "entity", "id", "data_supplier_id", "identifier", "copies"]
    out = None
    for entity, xw, master in _xwalks(catalog):
        ids = master.select(F.col("id").alias("master_id"))
        dangling = xw.join(ids, "master_id", "left_anti").distinct().select(
            F.lit("dangling_link").alias("check"), F.lit(entity).alias("entity"), F.col("master_id").alias("id"),
            "data_supplier_id", "identifier", F.lit(None).cast("bigint").alias("copies"),
        )
        repeated = (
            xw.groupBy("master_id", "data_supplier_id", "identifier")
            .agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit("repeated_link").alias("check"), F.lit(entity).alias("entity"), F.col("master_id").alias("id"),
                    "data_supplier_id", "identifier", "copies")
        )
        part = dangling.unionByName(repeated)
        out = part if out is None else out.unionByName(part)
    missing = catalog.flavor.join(catalog.vendor.select(F.col("id").alias("vendor_id")), "vendor_id", "left_anti").select(
        F.lit("missing_vendor").alias("check"), F.lit(FLAVOR).alias("entity"), "id",
        F.lit(None).cast("int").alias("data_supplier_id"), F.lit(None).cast("string").alias("identifier"),
        F.lit(None).cast("bigint").alias("copies"),
    )
    return out.unionByName(missing.distinct()).select(*cols)


def crosswalk_coverage(catalog: Catalog) -> DataFrame:
    """Per entity and data supplier: link rows, distinct identifiers, linked existing masters and their share."""
    out = None
    for entity, xw, master in _xwalks(catalog):
        ids = master.select(F.col("id").alias("master_id")).distinct()
        masters = master.count()
        stats = xw.groupBy("data_supplier_id").agg(
            F.count("*").alias("link_rows"), F.count_distinct("identifier").alias("distinct_identifiers")
        )
        linked = xw.select("data_supplier_id", "master_id").distinct().join(ids, "master_id").groupBy("data_supplier_id").agg(
            F.count("*").alias("linked_masters")
        )
        part = (
            stats.join(linked, "data_supplier_id", "left")
            .select(
                F.lit(entity).alias("entity"),
                "data_supplier_id",
                "link_rows",
                "distinct_identifiers",
                F.coalesce("linked_masters", F.lit(0)).cast("bigint").alias("linked_masters"),
                F.try_divide(F.coalesce("linked_masters", F.lit(0)).cast("double"), F.lit(masters)).alias("share"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def master_key_collisions(catalog: Catalog) -> DataFrame:
    """Natural keys held by more than one master row, with the ids holding them."""
    v = (
        catalog.vendor.where(F.col("name").isNotNull() & F.col("code").isNotNull())
        .groupBy("name", "code")
        .agg(F.count("*").alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n") > 1)
        .select(F.lit(VENDOR).alias("entity"), F.lit(None).cast("bigint").alias("vendor_id"), "name", "code", "n", "ids")
    )
    f = (
        catalog.flavor.where(F.col("vendor_id").isNotNull() & F.col("name").isNotNull())
        .groupBy("vendor_id", "name")
        .agg(F.count("*").alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n") > 1)
        .select(F.lit(FLAVOR).alias("entity"), "vendor_id", "name", F.lit(None).cast("string").alias("code"), "n", "ids")
    )
    return v.unionByName(f)


def identifier_conflicts(catalog: Catalog) -> DataFrame:
    """Identifiers linked to several masters (``one_to_many``) and masters with several identifiers of one supplier (``many_to_one``)."""
    out = None
    for entity, xw, _ in _xwalks(catalog):
        links = xw.distinct()
        one_to_many = (
            links.groupBy("data_supplier_id", "identifier")
            .agg(F.count_distinct("master_id").alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(entity).alias("entity"), F.lit("one_to_many").alias("kind"), "data_supplier_id", "identifier",
                    F.lit(None).cast("bigint").alias("master_id"), "n")
        )
        many_to_one = (
            links.groupBy("data_supplier_id", "master_id")
            .agg(F.count_distinct("identifier").alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(entity).alias("entity"), F.lit("many_to_one").alias("kind"), "data_supplier_id",
                    F.lit(None).cast("string").alias("identifier"), "master_id", "n")
        )
        part = one_to_many.unionByName(many_to_one)
        out = part if out is None else out.unionByName(part)
    return out


def catalog_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Flavor master rows a load inserted, and rows whose name, slug or density changed (null equal to null)."""
    b = before.select(
        "id", F.col("name").alias("old_name"), F.col("slug").alias("old_slug"), F.col("density").alias("old_density"),
        F.lit(True).alias("_old"),
    )
    a = after.select("id", "vendor_id", F.col("name").alias("new_name"), F.col("slug").alias("new_slug"), F.col("density").alias("new_density"))
    joined = a.join(b, "id", "left")
    differs = (
        ~F.col("old_name").eqNullSafe(F.col("new_name"))
        | ~F.col("old_slug").eqNullSafe(F.col("new_slug"))
        | ~F.col("old_density").eqNullSafe(F.col("new_density"))
    )
    change = F.when(F.col("_old").isNull(), F.lit("inserted")).when(differs, F.lit("updated"))
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "id", "vendor_id", "change", "old_name", "new_name", "old_slug", "new_slug",
        F.col("old_density").cast("decimal(5,4)").alias("old_density"),
        F.col("new_density").cast("decimal(5,4)").alias("new_density"),
    )
