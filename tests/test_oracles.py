"""Queries with a reference SQL statement against DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from sapor.jobs import catalog, feed, sheets
from sapor.operators import bridge, history, merge, quality, staging
from sapor.operators import feed_stats
from sapor.plans import load
from sapor.sources import pages, sheets as sheet_sources

CASES = [
    ("scope_crosswalk", feed.scope_crosswalk, merge.SCOPE_CROSSWALK_SQL),
    ("catalog_integrity_check", catalog.catalog_integrity_check, quality.CATALOG_INTEGRITY_CHECK_SQL),
    ("crosswalk_coverage", catalog.crosswalk_coverage, quality.CROSSWALK_COVERAGE_SQL),
    ("master_key_collisions", catalog.master_key_collisions, quality.MASTER_KEY_COLLISIONS_SQL),
    ("identifier_conflicts", catalog.identifier_conflicts, quality.IDENTIFIER_CONFLICTS_SQL),
    ("download_lateness", feed.download_lateness, pages.DOWNLOAD_LATENESS_SQL),
    ("screen_pages", feed.screen_pages, pages.SCREEN_PAGES_SQL),
    ("audit_pages", feed.audit_pages, pages.AUDIT_PAGES_SQL),
    ("refetch_list", feed.refetch_list, pages.REFETCH_LIST_SQL),
    ("read_scrape_logs", sheets.read_scrape_logs, sheet_sources.READ_SCRAPE_LOGS_SQL),
    ("filter_accepted", feed.filter_accepted, staging.FILTER_ACCEPTED_SQL),
    ("lookup_first", feed.lookup_first, staging.LOOKUP_FIRST_SQL),
    ("find_orphans", feed.find_orphans, staging.FIND_ORPHANS_SQL),
    ("referenced_parents", feed.referenced_parents, staging.REFERENCED_PARENTS_SQL),
    ("read_vendor_pages", feed.read_vendor_pages, staging.READ_VENDOR_PAGES_SQL),
    ("stage_vendors", feed.stage_vendors, staging.STAGE_VENDORS_SQL),
    ("check_keys", feed.check_keys, staging.CHECK_KEYS_SQL),
    ("vendor_changes", catalog.vendor_changes, staging.VENDOR_CHANGES_SQL),
    ("rejected_but_listed", catalog.rejected_but_listed, staging.REJECTED_BUT_LISTED_SQL),
    ("unseen_catalog_flavors", catalog.unseen_catalog_flavors, staging.UNSEEN_CATALOG_FLAVORS_SQL),
    ("direct_vendor_insert", feed.direct_vendor_insert, staging.DIRECT_VENDOR_INSERT_SQL),
    ("heavy_vendors", catalog.heavy_vendors, staging.HEAVY_VENDORS_SQL),
    ("enforce_types", feed.enforce_types, staging.ENFORCE_TYPES_SQL),
    ("vendor_flavor_summary", catalog.vendor_flavor_summary, staging.VENDOR_FLAVOR_SUMMARY_SQL),
    ("name_variants", catalog.name_variants, staging.NAME_VARIANTS_SQL),
    ("merge_vendors", feed.merge_vendors, load.MERGE_VENDORS_SQL),
    ("merge_flavors", feed.merge_flavors, load.MERGE_FLAVORS_SQL),
    ("import_catalog", feed.import_catalog, load.IMPORT_CATALOG_SQL),
    ("load_report", feed.load_report, load.LOAD_REPORT_SQL),
    ("resolve_foreign_key", feed.resolve_foreign_key, load.RESOLVE_FOREIGN_KEY_SQL),
    ("exclude_linked", feed.exclude_linked, load.EXCLUDE_LINKED_SQL),
    ("rank_duplicates", feed.rank_duplicates, load.RANK_DUPLICATES_SQL),
    ("assign_ids", feed.assign_ids, load.ASSIGN_IDS_SQL),
    ("match_by_identifier", feed.match_by_identifier, load.MATCH_BY_IDENTIFIER_SQL),
    ("match_by_natural_key", feed.match_by_natural_key, load.MATCH_BY_NATURAL_KEY_SQL),
    ("find_new_rows", feed.find_new_rows, load.FIND_NEW_ROWS_SQL),
    ("insert_new", feed.insert_new, load.INSERT_NEW_SQL),
    ("update_matched", feed.update_matched, load.UPDATE_MATCHED_SQL),
    ("link_identifiers", feed.link_identifiers, load.LINK_IDENTIFIERS_SQL),
    ("outcome_by_download", feed.outcome_by_download, load.OUTCOME_BY_DOWNLOAD_SQL),
    ("quarantine_rows", feed.quarantine_rows, load.QUARANTINE_ROWS_SQL),
    ("catalog_diff", catalog.catalog_diff, load.CATALOG_DIFF_SQL),
    ("bridge_identifiers", catalog.bridge_identifiers, bridge.BRIDGE_IDENTIFIERS_SQL),
]
# Jobs that run a whole load are compared on sf0.01 and the odd tables only, to keep the suite short.
WHOLE_LOAD = {
    "merge_vendors", "merge_flavors", "import_catalog", "load_report", "resolve_foreign_key", "exclude_linked",
    "rank_duplicates", "assign_ids", "insert_new", "update_matched", "link_identifiers", "outcome_by_download",
    "catalog_diff",
}
TABLES = ["feed_pages", "download_runs", "catalog_vendor", "catalog_flavor", "vendor_identifier", "flavor_identifier", "sheet_lines"]


def _norm(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, list):
        return tuple(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    if folder == "sf0.001" and name in WHOLE_LOAD:
        pytest.skip("whole loads are compared on sf0.01 and odd")
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in job(spark, base).collect()), key=_key)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_record_winners_match_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW feed_pages AS SELECT * FROM read_parquet('{base}/feed_pages.parquet')")
    expected = sorted(tuple(_norm(v) for v in r) for r in con.sql(feed_stats.LATEST_RECORD_LOCATOR_SQL).fetchall())
    cols = ["mix_sid", "page_path", "position", "landed_at", "versions"]
    got = sorted(tuple(_norm(r[c]) for c in cols) for r in catalog.latest_record_per_identifier(spark, base).select(*cols).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flavor_record_fields_match_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW feed_pages AS SELECT * FROM read_parquet('{base}/feed_pages.parquet')")
    rel = con.sql(pages.READ_JSON_PAGES_FIELDS_SQL)
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    got = sorted((tuple(_norm(r[c]) for c in rel.columns) for r in feed.read_json_pages(spark, base).collect()), key=_key)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_match_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW feed_pages AS SELECT * FROM read_parquet('{base}/feed_pages.parquet')")
    rel = con.sql(history.FLAVOR_HISTORY_SQL)
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    got = sorted((tuple(_norm(r[c]) for c in rel.columns) for r in catalog.flavor_history(spark, base).collect()), key=_key)
    assert got == expected
