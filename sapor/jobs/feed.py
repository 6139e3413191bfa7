"""Feed and catalog-load jobs over a folder of tables.

Each job takes a session and the folder holding ``feed_pages``,
``download_runs`` and the prior catalog (``catalog_vendor``, ``catalog_flavor``,
``vendor_identifier``, ``flavor_identifier``) as Parquet, and returns a
DataFrame. Jobs that write (a new catalog version, quarantine tables) write
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapor.functions import page_fields as PF
from sapor.operators import merge as M
from sapor.operators import staging as S
from sapor.plans import load as L
from sapor.plans import replay as RP
from sapor.session import new_work_dir
from sapor.sources import pages as P
from sapor.sources.catalog import Catalog, catalog_from_folder, conform, read_version, write_changes, VENDOR_SCHEMA
from sapor.tables import Tables

SUPPLIER = L.FEED_SUPPLIER


def _load(spark: SparkSession, tables_dir: str, **kwargs) -> L.LoadResult:
    t = Tables(spark, tables_dir)
    return L.load_pages(t.feed_pages, catalog_from_folder(spark, tables_dir), **kwargs)


def _staging(spark: SparkSession, tables_dir: str) -> S.Staging:
    flavors, vendors = L.read_feed(Tables(spark, tables_dir).feed_pages)
    return S.stage(flavors, vendors)


# Pages -----------------------------------------------------------------------


def screen_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.screen_pages(Tables(spark, tables_dir).feed_pages)


def read_json_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.read_json_pages(Tables(spark, tables_dir).feed_pages)


def read_vendor_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.read_vendor_pages(Tables(spark, tables_dir).feed_pages)


def audit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.audit_pages(t.download_runs, t.feed_pages)


def salvage_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.salvage_pages(Tables(spark, tables_dir).feed_pages)


def profile_feed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.profile_feed_fields(Tables(spark, tables_dir).feed_pages)


def refetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.refetch_list(P.audit_pages(t.download_runs, t.feed_pages), t.download_runs)


def download_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.download_lateness(t.download_runs, t.feed_pages)


# Staging -----------------------------------------------------------------------


def filter_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    flavors = S.filter_accepted(P.flavor_records(Tables(spark, tables_dir).feed_pages))
    return flavors.select("page_path", "position", "mix_sid", "accepted")


def lookup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = S.lookup_first(P.vendor_records(Tables(spark, tables_dir).feed_pages))
    return first.select("mix_sid", "page_path", "position", "id", "name", "slug", "abbreviation", "copies")


def referenced_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    return S.referenced_parents(st.flavors, st.vendors)


def stage_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staging(spark, tables_dir).staged_vendors.select(*S.STAGED_VENDOR_COLUMNS)


def stage_flavors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staging(spark, tables_dir).staged_flavors.select(*S.STAGED_FLAVOR_COLUMNS)


def find_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staging(spark, tables_dir).orphans


def enforce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staging(spark, tables_dir).type_errors


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staging(spark, tables_dir).key_problems.select("entity", "page_path", "position", "identifier", "problem", "copies")


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan and invalid rows with all their reasons; also written, with each record's raw text, as a table."""
    pages = Tables(spark, tables_dir).feed_pages
    flavors, vendors = L.read_feed(pages, keep_raw=True)
    st = S.stage(flavors, vendors)
    rows = S.quarantine_rows(st)
    raw = flavors.select(F.lit(S.FLAVOR).alias("entity"), "page_path", "position", "raw").unionByName(
        vendors.select(F.lit(S.VENDOR).alias("entity"), "page_path", "position", "raw")
    )
    out = new_work_dir(spark, "quarantine")
    rows.join(raw, ["entity", "page_path", "position"], "left").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("entity", "page_path", "position", "identifier", "reasons")


# Matching and merging ------------------------------------------------------------


def scope_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = catalog_from_folder(spark, tables_dir)
    v = M.scope_crosswalk(cat.vendor_identifier, "vendor_id", SUPPLIER).select(F.lit(S.VENDOR).alias("entity"), "master_id", "identifier")
    f = M.scope_crosswalk(cat.flavor_identifier, "flavor_id", SUPPLIER).select(F.lit(S.FLAVOR).alias("entity"), "master_id", "identifier")
    return v.unionByName(f)


def match_by_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    cat = catalog_from_folder(spark, tables_dir)
    v = M.match_by_identifier(st.valid_vendors, M.scope_crosswalk(cat.vendor_identifier, "vendor_id", SUPPLIER))
    f = M.match_by_identifier(st.valid_flavors, M.scope_crosswalk(cat.flavor_identifier, "flavor_id", SUPPLIER))
    return v.select(F.lit(S.VENDOR).alias("entity"), "identifier", "master_id").unionByName(
        f.select(F.lit(S.FLAVOR).alias("entity"), "identifier", "master_id")
    )


def _unlinked_vendors(st: S.Staging, cat: Catalog) -> DataFrame:
    return M.exclude_linked(st.valid_vendors, cat.vendor_identifier, SUPPLIER)


def match_by_natural_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    cat = catalog_from_folder(spark, tables_dir)
    index = M.natural_key_index(cat.vendor, M.VENDOR_SPEC.natural_key)
    return _unlinked_vendors(st, cat).join(index, ["name", "code"]).select(
        "identifier", F.col("nat_id").alias("master_id"), "matches"
    )


def find_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _staging(spark, tables_dir)
    cat = catalog_from_folder(spark, tables_dir)
    index = M.natural_key_index(cat.vendor, M.VENDOR_SPEC.natural_key)
    return (
        _unlinked_vendors(st, cat)
        .join(index, ["name", "code"], "left_anti")
        .select("identifier", "name", "slug", "code", (F.col("name").isNotNull() & F.col("code").isNotNull()).alias("insertable"))
    )


def _merged_vendors(spark: SparkSession, tables_dir: str) -> M.MergeResult:
    return L.merge_vendors(_staging(spark, tables_dir), catalog_from_folder(spark, tables_dir).conformed())


def _resolved_flavors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid staged flavors whose vendor is in the merged vendor master; no flavor merge runs."""
    staging = _staging(spark, tables_dir)
    vendors = L.merge_vendors(staging, catalog_from_folder(spark, tables_dir).conformed())
    return L.resolve_flavors(staging, vendors).where(F.col("vendor_id").isNotNull())


def merge_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _merged_vendors(spark, tables_dir).decisions.select("identifier", "outcome", "master_id")


def update_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _merged_vendors(spark, tables_dir).updated_master.select("id", "name", "slug", "code", "changed")


def insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    vendors = _merged_vendors(spark, tables_dir)
    ids = (
        vendors.decisions.where(F.col("outcome") == M.INSERTED)
        .groupBy(F.col("master_id").alias("id"))
        .agg(F.array_sort(F.collect_list("identifier")).alias("identifiers"))
    )
    return vendors.new_rows.join(ids, "id").select("id", "name", "slug", "code", "identifiers")


def resolve_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _resolved_flavors(spark, tables_dir).select("page_path", "position", "identifier", "vendor_id")


def exclude_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = catalog_from_folder(spark, tables_dir)
    return M.exclude_linked(_resolved_flavors(spark, tables_dir), cat.flavor_identifier, SUPPLIER).select(
        "page_path", "position", "identifier", "vendor_id"
    )


def rank_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _resolved_flavors(spark, tables_dir).select("page_path", "position", "identifier", "vendor_id", "name")
    return M.rank_duplicates(rows, M.FLAVOR_SPEC.natural_key).select(
        "page_path", "position", "identifier", "vendor_id", "name", F.col("rank").cast("int").alias("rank")
    )


def merge_flavors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).flavor_decisions.select(*L.FLAVOR_DECISION_COLUMNS)


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _load(spark, tables_dir)
    return res.flavor_decisions.where(F.col("outcome") == M.INSERTED).select("identifier", F.col("master_id").alias("id"))


def skip_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Would-be flavor inserts that break a unique key on (vendor_id, slug)."""
    res = _load(spark, tables_dir)
    cat = catalog_from_folder(spark, tables_dir)
    candidates = res.flavors.decisions.where(F.col("outcome") == M.INSERTED)
    return M.skip_conflicts(candidates, cat.flavor, ("vendor_id", "slug")).select(
        "page_path", "position", "identifier", "vendor_id", "slug"
    )


def link_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).catalog.flavor_identifier.select("flavor_id", "data_supplier_id", "identifier")


def import_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole load: writes and publishes the new catalog version, returns one outcome per feed row."""
    res = _load(spark, tables_dir)
    path = L.publish(res, new_work_dir(spark, "catalog"), "v00000001", with_outcomes=True, pages=Tables(spark, tables_dir).feed_pages)
    return spark.read.parquet(f"{path}/outcomes").select(*L.OUTCOME_COLUMNS)


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the feed, then the latest copies of flavors set aside as repeated; each is a catalog version of its own.

    The second version also holds the quarantine table, which marks the rows that were loaded or superseded.
    """
    res = _load(spark, tables_dir)
    root = new_work_dir(spark, "catalog")
    L.publish(res, root, "v00000001")
    replay = RP.replay_quarantine(res.staging, read_version(spark, root, "v00000001"))
    path = write_changes(replay.changes, "v00000001", root, "v00000002", {"replayed": replay.outcomes, "quarantined_rows": replay.quarantine})
    return spark.read.parquet(f"{path}/replayed")


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _load(spark, tables_dir)
    return L.load_report(res.outcomes, res.staging)


def outcome_by_download(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _load(spark, tables_dir)
    runs = Tables(spark, tables_dir).feed_pages.select("page_path", "download_id")
    return (
        res.flavor_outcomes.join(runs, "page_path")
        .groupBy("download_id", "outcome")
        .agg(F.count("*").alias("n"))
    )


def direct_vendor_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends vendor records with their source ids kept; each rejected record is reported with its reason."""
    from sapor.operators.direct import append_with_rejects

    t = Tables(spark, tables_dir)
    records = P.vendor_records(t.feed_pages)
    master = conform(t.read("catalog_vendor"), VENDOR_SCHEMA)
    result = append_with_rejects(master, records)
    out = new_work_dir(spark, "direct_insert")
    result.master.write.mode("errorifexists").parquet(f"{out}/catalog_vendor")
    result.statuses.where(F.col("status") == "rejected").write.mode("errorifexists").parquet(f"{out}/rejected")
    return result.statuses
