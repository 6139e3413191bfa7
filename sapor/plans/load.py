"""One catalog load: landed pages in, a new catalog version and one outcome per feed row out.

Steps, each a DataFrame plan:

1. Scan vendor and flavor pages strictly; bad pages contribute no records.
2. Stage: accept, look up each named vendor's first record, project, validate.
3. Merge vendors into the prior vendor master and crosswalk.
4. Resolve each flavor's vendor through the merged vendor crosswalk, then merge
   flavors into the prior flavor master and crosswalk.
5. Give every flavor record and every vendor id one outcome.

Invalid and orphan rows are quarantined by default; ``on_invalid="fail"``
raises before anything is written instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.functions import json_pages as jp
from sapor.functions.values import staged_density
from sapor.operators import merge as M
from sapor.operators import staging as S
from sapor.session import work_root
from sapor.sources import pages as P
from sapor.sources.catalog import Catalog, write_catalog

SKIPPED = "skipped"
UNREFERENCED = "unreferenced"
FEED_SUPPLIER = 2

# Reference SQL (DuckDB, tables as views under their names) for the merges and the whole load,
# composed from the staging statements in sapor.operators.staging.
_MERGE_CTES = f"""
acc AS ({S._ACCEPTED}),
sv AS ({S._STAGED_VENDORS}),
listed AS (
  SELECT entity, page_path, position FROM ({S.ENFORCE_TYPES_SQL})
  UNION SELECT entity, page_path, position FROM ({S.CHECK_KEYS_SQL})
),
vv AS (SELECT sv.* FROM sv ANTI JOIN (SELECT * FROM listed WHERE entity = 'vendor') l USING (page_path, position)),
vx AS (SELECT identifier, min(vendor_id) AS link_id FROM vendor_identifier WHERE data_supplier_id = 2 GROUP BY identifier),
vnat AS (SELECT name, code, min(id) AS nat_id FROM catalog_vendor WHERE name IS NOT NULL AND code IS NOT NULL GROUP BY name, code),
vd0 AS (
  SELECT vv.*, vx.link_id, vnat.nat_id,
         CASE WHEN vx.link_id IS NOT NULL THEN 'updated'
              WHEN vnat.nat_id IS NOT NULL THEN 'linked'
              WHEN vv.name IS NULL OR vv.code IS NULL THEN 'invalid' ELSE 'inserted' END AS outcome
  FROM vv LEFT JOIN vx USING (identifier) LEFT JOIN vnat ON vnat.name = vv.name AND vnat.code = vv.code
),
vgi AS (
  SELECT name, code, (SELECT coalesce(max(id), 0) FROM catalog_vendor) + row_number() OVER (ORDER BY first_id) AS new_id
  FROM (SELECT name, code, min(identifier) AS first_id FROM vd0 WHERE outcome = 'inserted' GROUP BY name, code)
),
vd AS (
  SELECT vd0.*, CASE vd0.outcome WHEN 'updated' THEN link_id WHEN 'linked' THEN nat_id WHEN 'inserted' THEN vgi.new_id END AS master_id
  FROM vd0 LEFT JOIN vgi ON vd0.outcome = 'inserted' AND vgi.name = vd0.name AND vgi.code = vd0.code
),
vlinks AS (
  SELECT identifier, min(vendor_id) AS vendor_id FROM (
    SELECT identifier, vendor_id FROM vendor_identifier WHERE data_supplier_id = 2
    UNION ALL SELECT identifier, master_id FROM vd WHERE outcome IN ('linked', 'inserted')
  ) GROUP BY identifier
),
sf AS (
  SELECT page_path, position, mix_sid AS identifier, vendor_mix_sid AS vendor_identifier, name, slug,
         CASE WHEN abs(round(TRY_CAST(num AS DECIMAL(38, 18)), 4)) < 10
              THEN CAST(round(TRY_CAST(num AS DECIMAL(38, 18)), 4) AS DECIMAL(5, 4)) END AS density
  FROM (SELECT *, {S._DENSITY_NUMBER} AS num FROM acc) WHERE accepted AND vendor_mix_sid IN (SELECT identifier FROM sv)
),
vf AS (SELECT sf.* FROM sf ANTI JOIN (SELECT * FROM listed WHERE entity = 'flavor') l USING (page_path, position)),
rf AS (SELECT vf.*, vlinks.vendor_id FROM vf LEFT JOIN vlinks ON vlinks.identifier = vf.vendor_identifier),
fr AS (SELECT *, row_number() OVER (PARTITION BY vendor_id, name ORDER BY identifier) AS rank FROM rf WHERE vendor_id IS NOT NULL),
fx AS (SELECT identifier, min(flavor_id) AS link_id FROM flavor_identifier WHERE data_supplier_id = 2 GROUP BY identifier),
fnat AS (SELECT vendor_id, name, min(id) AS nat_id FROM catalog_flavor WHERE name IS NOT NULL GROUP BY vendor_id, name),
fd0 AS (
  SELECT fr.*, fx.link_id, fnat.nat_id,
         CASE WHEN fx.link_id IS NOT NULL THEN 'updated' WHEN fr.rank > 1 THEN 'duplicate'
              WHEN fr.name IS NULL THEN 'invalid' WHEN fnat.nat_id IS NOT NULL THEN 'linked' ELSE 'inserted' END AS outcome
  FROM fr LEFT JOIN fx USING (identifier) LEFT JOIN fnat ON fnat.vendor_id = fr.vendor_id AND fnat.name = fr.name
),
fins AS (
  SELECT identifier, (SELECT coalesce(max(id), 0) FROM catalog_flavor) + row_number() OVER (ORDER BY identifier) AS new_id
  FROM fd0 WHERE outcome = 'inserted'
),
fd AS (
  SELECT fd0.page_path, fd0.position, fd0.identifier, fd0.vendor_id, CAST(fd0.rank AS INTEGER) AS rank, fd0.outcome,
         CAST(CASE fd0.outcome WHEN 'updated' THEN link_id WHEN 'linked' THEN nat_id WHEN 'inserted' THEN fins.new_id END AS BIGINT) AS master_id
  FROM fd0 LEFT JOIN fins ON fd0.outcome = 'inserted' AND fins.identifier = fd0.identifier
  UNION ALL
  SELECT page_path, position, identifier, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), 'orphan', CAST(NULL AS BIGINT)
  FROM rf WHERE vendor_id IS NULL
),
orph AS ({S.FIND_ORPHANS_SQL}),
first_v AS ({S.LOOKUP_FIRST_SQL}),
outcomes AS (
  SELECT 'flavor' AS entity, a.page_path, a.position, a.mix_sid AS identifier,
         CASE WHEN NOT a.accepted THEN 'skipped'
              WHEN o.page_path IS NOT NULL THEN 'orphan'
              WHEN l.page_path IS NOT NULL THEN 'invalid' ELSE fd.outcome END AS outcome,
         CASE WHEN a.accepted AND o.page_path IS NULL AND l.page_path IS NULL AND fd.outcome IN ('updated', 'linked', 'inserted')
              THEN fd.master_id END AS master_id
  FROM acc a
  LEFT JOIN orph o ON o.page_path = a.page_path AND o.position = a.position
  LEFT JOIN (SELECT DISTINCT page_path, position FROM listed WHERE entity = 'flavor') l ON l.page_path = a.page_path AND l.position = a.position
  LEFT JOIN fd ON fd.page_path = a.page_path AND fd.position = a.position
  UNION ALL
  SELECT 'vendor', f.page_path, f.position, f.mix_sid,
         CASE WHEN f.mix_sid NOT IN (SELECT identifier FROM sv) THEN 'unreferenced'
              WHEN l.page_path IS NOT NULL THEN 'invalid' ELSE vd.outcome END,
         CASE WHEN f.mix_sid IN (SELECT identifier FROM sv) AND l.page_path IS NULL AND vd.outcome IN ('updated', 'linked', 'inserted')
              THEN CAST(vd.master_id AS BIGINT) END
  FROM first_v f
  LEFT JOIN (SELECT DISTINCT page_path, position FROM listed WHERE entity = 'vendor') l ON l.page_path = f.page_path AND l.position = f.position
  LEFT JOIN vd ON vd.page_path = f.page_path AND vd.position = f.position
)
"""

MERGE_VENDORS_SQL = f"WITH {_MERGE_CTES} SELECT identifier, outcome, CAST(master_id AS BIGINT) AS master_id FROM vd"

MERGE_FLAVORS_SQL = f"WITH {_MERGE_CTES} SELECT page_path, position, identifier, vendor_id, rank, outcome, master_id FROM fd"

IMPORT_CATALOG_SQL = f"WITH {_MERGE_CTES} SELECT entity, page_path, position, identifier, outcome, master_id FROM outcomes"

LOAD_REPORT_SQL = f"""
WITH {_MERGE_CTES}
SELECT entity, outcome, CAST(count(*) AS BIGINT) AS n FROM outcomes GROUP BY entity, outcome
UNION ALL SELECT 'vendor', 'staged', CAST(count(*) AS BIGINT) FROM sv
UNION ALL SELECT 'flavor', 'staged', CAST(count(*) AS BIGINT) FROM sf
"""

RESOLVE_FOREIGN_KEY_SQL = f"WITH {_MERGE_CTES} SELECT page_path, position, identifier, vendor_id FROM rf WHERE vendor_id IS NOT NULL"

EXCLUDE_LINKED_SQL = f"""
WITH {_MERGE_CTES}
SELECT page_path, position, identifier, vendor_id FROM rf
WHERE vendor_id IS NOT NULL AND identifier NOT IN (SELECT identifier FROM flavor_identifier WHERE data_supplier_id = 2)
"""

RANK_DUPLICATES_SQL = f"WITH {_MERGE_CTES} SELECT page_path, position, identifier, vendor_id, name, CAST(rank AS INTEGER) AS rank FROM fr"

ASSIGN_IDS_SQL = f"WITH {_MERGE_CTES} SELECT identifier, master_id AS id FROM fd WHERE outcome = 'inserted'"

MATCH_BY_IDENTIFIER_SQL = f"""
WITH {_MERGE_CTES}
SELECT DISTINCT 'vendor' AS entity, vv.identifier, x.vendor_id AS master_id
FROM vv JOIN vendor_identifier x ON x.identifier = vv.identifier AND x.data_supplier_id = 2
UNION
SELECT DISTINCT 'flavor', vf.identifier, x.flavor_id
FROM vf JOIN flavor_identifier x ON x.identifier = vf.identifier AND x.data_supplier_id = 2
"""

_UNLINKED_VENDORS = "SELECT * FROM vv WHERE identifier NOT IN (SELECT identifier FROM vendor_identifier WHERE data_supplier_id = 2)"

MATCH_BY_NATURAL_KEY_SQL = f"""
WITH {_MERGE_CTES}
SELECT u.identifier, min(c.id) AS master_id, CAST(count(*) AS BIGINT) AS matches
FROM ({_UNLINKED_VENDORS}) u JOIN catalog_vendor c ON c.name = u.name AND c.code = u.code
GROUP BY u.identifier
"""

FIND_NEW_ROWS_SQL = f"""
WITH {_MERGE_CTES}
SELECT u.identifier, u.name, u.slug, u.code, u.name IS NOT NULL AND u.code IS NOT NULL AS insertable
FROM ({_UNLINKED_VENDORS}) u
WHERE NOT EXISTS (SELECT 1 FROM catalog_vendor c WHERE c.name = u.name AND c.code = u.code)
"""

INSERT_NEW_SQL = f"""
WITH {_MERGE_CTES}
SELECT CAST(master_id AS BIGINT) AS id, min(name) AS name, arg_min_null(slug, identifier) AS slug, min(code) AS code,
       list_sort(list(identifier)) AS identifiers
FROM vd WHERE outcome = 'inserted' GROUP BY master_id
"""

UPDATE_MATCHED_SQL = f"""
WITH {_MERGE_CTES},
w AS (
  SELECT x.vendor_id, arg_min_null(vd.name, vd.identifier) AS name, arg_min_null(vd.slug, vd.identifier) AS slug,
         arg_min_null(vd.code, vd.identifier) AS code, true AS hit
  FROM vd JOIN vendor_identifier x ON x.identifier = vd.identifier AND x.data_supplier_id = 2
  WHERE vd.outcome = 'updated' GROUP BY x.vendor_id
)
SELECT c.id,
       CASE WHEN w.hit THEN w.name ELSE c.name END AS name,
       CASE WHEN w.hit THEN w.slug ELSE c.slug END AS slug,
       CASE WHEN w.hit THEN w.code ELSE c.code END AS code,
       coalesce(w.hit AND (c.name IS DISTINCT FROM w.name OR c.slug IS DISTINCT FROM w.slug OR c.code IS DISTINCT FROM w.code), false) AS changed
FROM catalog_vendor c LEFT JOIN w ON w.vendor_id = c.id
"""

LINK_IDENTIFIERS_SQL = f"""
WITH {_MERGE_CTES}
SELECT flavor_id, data_supplier_id, identifier FROM flavor_identifier
UNION ALL
SELECT master_id, 2, identifier FROM fd WHERE outcome IN ('linked', 'inserted')
"""

OUTCOME_BY_DOWNLOAD_SQL = f"""
WITH {_MERGE_CTES}
SELECT p.download_id, o.outcome, CAST(count(*) AS BIGINT) AS n
FROM outcomes o JOIN feed_pages p ON p.page_path = o.page_path
WHERE o.entity = 'flavor' GROUP BY p.download_id, o.outcome
"""

CATALOG_DIFF_SQL = f"""
WITH {_MERGE_CTES},
upd AS (
  SELECT x.flavor_id, arg_min_null(fd0.name, fd0.identifier) AS name, arg_min_null(fd0.slug, fd0.identifier) AS slug,
         arg_min_null(fd0.density, fd0.identifier) AS density
  FROM fd0 JOIN flavor_identifier x ON x.identifier = fd0.identifier AND x.data_supplier_id = 2
  WHERE fd0.outcome = 'updated' GROUP BY x.flavor_id
),
after AS (
  SELECT c.id, c.vendor_id,
         CASE WHEN u.flavor_id IS NOT NULL THEN u.name ELSE c.name END AS name,
         CASE WHEN u.flavor_id IS NOT NULL THEN u.slug ELSE c.slug END AS slug,
         CASE WHEN u.flavor_id IS NOT NULL THEN u.density ELSE c.density END AS density
  FROM catalog_flavor c LEFT JOIN upd u ON u.flavor_id = c.id
  UNION ALL
  SELECT fins.new_id, fd0.vendor_id, fd0.name, fd0.slug, fd0.density FROM fd0 JOIN fins USING (identifier)
)
SELECT a.id, a.vendor_id, CASE WHEN c.id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       c.name AS old_name, a.name AS new_name, c.slug AS old_slug, a.slug AS new_slug,
       CAST(c.density AS DECIMAL(5, 4)) AS old_density, CAST(a.density AS DECIMAL(5, 4)) AS new_density
FROM after a LEFT JOIN catalog_flavor c ON c.id = a.id
WHERE c.id IS NULL OR c.name IS DISTINCT FROM a.name OR c.slug IS DISTINCT FROM a.slug OR c.density IS DISTINCT FROM a.density
"""

QUARANTINE_ROWS_SQL = f"""
WITH {_MERGE_CTES},
q AS (
  SELECT 'flavor' AS entity, page_path, position, mix_sid AS identifier, [reason] AS reasons FROM ({S.FIND_ORPHANS_SQL})
  UNION ALL SELECT entity, page_path, position, identifier, reasons FROM ({S.ENFORCE_TYPES_SQL})
  UNION ALL SELECT entity, page_path, position, identifier, [problem] FROM ({S.CHECK_KEYS_SQL})
)
SELECT entity, page_path, position, min(identifier) AS identifier, list_sort(list_distinct(flatten(list(reasons)))) AS reasons
FROM q GROUP BY entity, page_path, position
"""

OUTCOME_COLUMNS = ["entity", "page_path", "position", "identifier", "outcome", "master_id"]
FLAVOR_DECISION_COLUMNS = ["page_path", "position", "identifier", "vendor_id", "rank", "outcome", "master_id"]


class LoadRejected(ValueError):
    """Raised by ``on_invalid="fail"`` when a feed row is an orphan or invalid."""


@dataclass
class LoadResult:
    staging: S.Staging
    vendors: M.MergeResult
    resolved: DataFrame  # valid staged flavors with vendor_id (null when unresolved)
    flavors: M.MergeResult
    flavor_decisions: DataFrame  # one row per valid staged flavor, orphans of the vendor lookup included
    catalog: Catalog  # the catalog after the load

    @property
    def changes(self) -> Catalog:
        """Only what the load changed: master rows as they are afterwards, each with ``change``, and added links."""
        return Catalog(self.vendors.changed_rows, self.flavors.changed_rows, self.vendors.links, self.flavors.links)

    @property
    def vendor_outcomes(self) -> DataFrame:
        st = self.staging
        staged = st.staged_vendors.select("page_path", "position", F.lit(True).alias("_staged"))
        listed = (
            st.type_errors.unionByName(st.key_problems.select("entity", "page_path", "position", "identifier", F.array("problem").alias("reasons")))
            .where(F.col("entity") == S.VENDOR)
            .select("page_path", "position", F.lit(True).alias("_listed"))
            .distinct()
        )
        merged = self.vendors.decisions.select("page_path", "position", F.col("outcome").alias("_merged"), "master_id")
        rows = (
            st.first_vendors.select("mix_sid", "page_path", "position")
            .join(staged, ["page_path", "position"], "left")
            .join(listed, ["page_path", "position"], "left")
            .join(merged, ["page_path", "position"], "left")
        )
        outcome = (
            F.when(F.col("_staged").isNull(), F.lit(UNREFERENCED))
            .when(F.col("_listed").isNotNull(), F.lit(M.INVALID))
            .otherwise(F.col("_merged"))
        )
        return rows.select(
            F.lit(S.VENDOR).alias("entity"),
            "page_path",
            "position",
            F.col("mix_sid").alias("identifier"),
            outcome.alias("outcome"),
            F.when(outcome.isin(M.UPDATED, M.LINKED, M.INSERTED), F.col("master_id")).cast("bigint").alias("master_id"),
        )

    @property
    def flavor_outcomes(self) -> DataFrame:
        st = self.staging
        orphans = st.orphans.select("page_path", "position", F.lit(True).alias("_orphan"))
        listed = (
            st.type_errors.select("entity", "page_path", "position")
            .unionByName(st.key_problems.select("entity", "page_path", "position"))
            .where(F.col("entity") == S.FLAVOR)
            .select("page_path", "position", F.lit(True).alias("_listed"))
            .distinct()
        )
        merged = self.flavor_decisions.select("page_path", "position", F.col("outcome").alias("_merged"), "master_id")
        rows = (
            st.flavors.select("page_path", "position", "mix_sid", "accepted")
            .join(orphans, ["page_path", "position"], "left")
            .join(listed, ["page_path", "position"], "left")
            .join(merged, ["page_path", "position"], "left")
        )
        outcome = (
            F.when(~F.col("accepted"), F.lit(SKIPPED))
            .when(F.col("_orphan").isNotNull(), F.lit(M.ORPHAN))
            .when(F.col("_listed").isNotNull(), F.lit(M.INVALID))
            .otherwise(F.coalesce("_merged", F.lit(M.ORPHAN)))
        )
        return rows.select(
            F.lit(S.FLAVOR).alias("entity"),
            "page_path",
            "position",
            F.col("mix_sid").alias("identifier"),
            outcome.alias("outcome"),
            F.when(outcome.isin(M.UPDATED, M.LINKED, M.INSERTED), F.col("master_id")).cast("bigint").alias("master_id"),
        )

    @property
    def outcomes(self) -> DataFrame:
        return self.flavor_outcomes.unionByName(self.vendor_outcomes)


def read_feed(pages: DataFrame, keep_raw: bool = False) -> tuple[DataFrame, DataFrame]:
    """Flavor and vendor records of the landed pages, checkpointed once so the scan runs once per load."""
    work_root(pages.sparkSession)
    flavors = P.flavor_records(pages, keep_raw=keep_raw).checkpoint(eager=True)
    vendors = P.vendor_records(pages, keep_raw=keep_raw).checkpoint(eager=True)
    return flavors, vendors


def merge_vendors(
    staging: S.Staging, catalog: Catalog, supplier_id: int = FEED_SUPPLIER, scope_updates: bool = True
) -> M.MergeResult:
    """Merges the valid staged vendors; the flavor tables are not read."""
    # Read by several steps of the merge: materialized once instead of derived again.
    rows = staging.valid_vendors.checkpoint(eager=True)
    return M.merge(M.VENDOR_SPEC, rows, catalog.vendor, catalog.vendor_identifier, supplier_id, scope_updates)


def resolve_flavors(staging: S.Staging, vendor_merge: M.MergeResult, supplier_id: int = FEED_SUPPLIER) -> DataFrame:
    """The valid staged flavors with the master id of their vendor, null where it has none."""
    rows = staging.valid_flavors.withColumn("density", staged_density("density"))
    return M.resolve_foreign_key(rows, vendor_merge.crosswalk, supplier_id)


def merge_flavors(
    resolved: DataFrame,
    catalog: Catalog,
    supplier_id: int = FEED_SUPPLIER,
    scope_updates: bool = True,
    unique_keys: tuple[tuple[str, ...], ...] = (),
) -> tuple[M.MergeResult, DataFrame]:
    """Merges resolved flavors; returns the merge and the decision rows including unresolved (orphan) flavors."""
    result = M.merge(
        M.FLAVOR_SPEC,
        resolved.where(F.col("vendor_id").isNotNull()),
        catalog.flavor,
        catalog.flavor_identifier,
        supplier_id,
        scope_updates,
        unique_keys,
    )
    orphans = resolved.where(F.col("vendor_id").isNull()).select(
        "page_path",
        "position",
        "identifier",
        F.col("vendor_id").cast("bigint").alias("vendor_id"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(M.ORPHAN).alias("outcome"),
        F.lit(None).cast("bigint").alias("master_id"),
    )
    decided = result.decisions.select(
        "page_path", "position", "identifier", "vendor_id", F.col("rank").cast("int").alias("rank"), "outcome", "master_id"
    )
    return result, decided.unionByName(orphans)


def load(
    flavor_records: DataFrame,
    vendor_records: DataFrame,
    catalog: Catalog,
    supplier_id: int = FEED_SUPPLIER,
    on_invalid: str = "quarantine",
    scope_updates: bool = True,
    unique_keys: tuple[tuple[str, ...], ...] = (),
) -> LoadResult:
    """Plans one load of the given records into ``catalog`` (nothing is written here)."""
    staging = S.stage(flavor_records, vendor_records)
    if on_invalid == "fail":
        bad = staging.orphans.limit(1).count() + staging.type_errors.limit(1).count() + staging.key_problems.limit(1).count()
        if bad:
            raise LoadRejected("the feed has orphan or invalid rows; nothing was written")
    elif on_invalid != "quarantine":
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
    return load_staged(staging, catalog, supplier_id, scope_updates, unique_keys)


def load_staged(
    staging: S.Staging,
    catalog: Catalog,
    supplier_id: int = FEED_SUPPLIER,
    scope_updates: bool = True,
    unique_keys: tuple[tuple[str, ...], ...] = (),
) -> LoadResult:
    """Plans the load of rows that are staged already; only this part of a load reads the catalog."""
    catalog = catalog.conformed()
    vendors = merge_vendors(staging, catalog, supplier_id, scope_updates)
    resolved = resolve_flavors(staging, vendors, supplier_id).checkpoint(eager=True)
    return load_resolved(staging, vendors, resolved, catalog, supplier_id, scope_updates, unique_keys)


def load_resolved(
    staging: S.Staging,
    vendors: M.MergeResult,
    resolved: DataFrame,
    catalog: Catalog,
    supplier_id: int = FEED_SUPPLIER,
    scope_updates: bool = True,
    unique_keys: tuple[tuple[str, ...], ...] = (),
) -> LoadResult:
    """Plans the rest of a load whose vendors are merged; of the catalog it reads the flavor tables only."""
    flavors, decisions = merge_flavors(resolved, catalog.conformed(), supplier_id, scope_updates, unique_keys)
    after = Catalog(vendors.master, flavors.master, vendors.crosswalk, flavors.crosswalk)
    return LoadResult(staging, vendors, resolved, flavors, decisions, after)


def keep_pages(pages: DataFrame, on_bad: str = "quarantine") -> DataFrame:
    """The pages a bad-page policy loads.

    ``quarantine`` loads every well-formed page (the scanner skips the rest);
    ``stop`` replays the scan-and-stop policy: per download run, only the pages
    before the first malformed or empty one, in path order.
    """
    if on_bad == "quarantine":
        return pages
    if on_bad != "stop":
        raise ValueError(f"on_bad must be 'quarantine' or 'stop', not {on_bad!r}")
    kept = P.screen_pages(pages).where(F.col("kept_stop")).select("page_path")
    return pages.join(kept, "page_path", "left_semi")


def load_pages(pages: DataFrame, catalog: Catalog, on_bad: str = "quarantine", **kwargs) -> LoadResult:
    """Plans a load straight from ``feed_pages`` rows, under a bad-page policy."""
    flavors, vendors = read_feed(keep_pages(pages, on_bad))
    return load(flavors, vendors, catalog, **kwargs)


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Pages that are malformed, empty or no array, with their status and whole body."""
    status = jp.page_status(pages.select("page_path", "body")).where(F.col("status") != jp.OK).select("page_path", "status")
    return pages.select("page_path", "download_id", "feed", "page_number", "landed_at", "body").join(status, "page_path")


def publish(result: LoadResult, root: str, version: str, with_outcomes: bool = False, pages: DataFrame | None = None) -> str:
    """Writes the catalog after the load as ``version`` under ``root``; returns its folder.

    With ``with_outcomes`` the load's outcome rows and report are published in
    the same version (as ``outcomes`` and ``load_report``), so they appear
    together with the catalog they describe or not at all. So are the orphan and
    invalid rows with their reasons (``quarantined_rows``) and, given the landed
    ``pages``, those that couldn't be loaded (``quarantined_pages``).
    """
    extras = None
    if with_outcomes:
        outcomes = result.outcomes.checkpoint(eager=True)
        extras = {
            "outcomes": outcomes,
            "load_report": load_report(outcomes, result.staging),
            "quarantined_rows": S.quarantine_rows(result.staging),
        }
        if pages is not None:
            extras["quarantined_pages"] = quarantine_pages(pages)
    return write_catalog(result.catalog, root, version, extras=extras)


def load_report(outcomes: DataFrame, staging: S.Staging) -> DataFrame:
    """Rows per (entity, outcome) of a load, plus the staged vendor and flavor counts as outcome ``staged``."""
    counts = outcomes.groupBy("entity", "outcome").agg(F.count("*").alias("n"))
    staged_v = staging.staged_vendors.agg(F.count("*").alias("n")).select(F.lit(S.VENDOR).alias("entity"), F.lit("staged").alias("outcome"), "n")
    staged_f = staging.staged_flavors.agg(F.count("*").alias("n")).select(F.lit(S.FLAVOR).alias("entity"), F.lit("staged").alias("outcome"), "n")
    return counts.unionByName(staged_v).unionByName(staged_f)
