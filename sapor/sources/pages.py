"""Landed feed pages: screening, flattening into records, and download audits.

``feed_pages`` holds one row per landed page file with its raw body. Pages are
scanned strictly (see :mod:`sapor.functions.json_pages`); everything after the
scan is DataFrame work keyed by page path or download run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.functions import json_pages as jp
from sapor.functions.values import integer_literal
from sapor.session import work_root

FLAVORS = "flavors"
VENDORS = "vendors"

# Fields of a flavor record. ``identifier`` overrides ``mix_sid`` when present.
FLAVOR_FIELDS = (
    jp.Field("mix_sid", "mix_sid"),
    jp.Field("vendor_mix_sid", "vendor.mix_sid"),
    jp.Field("name", "name"),
    jp.Field("slug", "slug"),
    jp.Field("density", "density", jp.LITERAL),
    jp.Field("confirmed", "confirmed", jp.LITERAL),
    jp.Field("rejected", "rejected", jp.LITERAL),
    jp.Field("identifier_field", "identifier"),
    jp.Field("has_identifier", "identifier", jp.PRESENT),
)

# Fields of a vendor record. ``identifier`` and ``code`` override ``mix_sid`` and ``abbreviation``.
VENDOR_FIELDS = (
    jp.Field("id_literal", "id", jp.LITERAL),
    jp.Field("mix_sid", "mix_sid"),
    jp.Field("name", "name"),
    jp.Field("slug", "slug"),
    jp.Field("abbreviation", "abbreviation"),
    jp.Field("website", "website"),
    jp.Field("identifier_field", "identifier"),
    jp.Field("has_identifier", "identifier", jp.PRESENT),
    jp.Field("code_field", "code"),
    jp.Field("has_code", "code", jp.PRESENT),
)

# Reference SQL (DuckDB) for the page statuses, the audit and the refetch list.
_PAGE_STATUS = r"""
  SELECT page_path, download_id, feed, page_number, timezone('UTC', landed_at) AS landed_at,
         CASE WHEN regexp_full_match(body, '\s*') THEN 'empty'
              WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN 'ok'
              WHEN json_valid(body) THEN 'not_array' ELSE 'malformed' END AS status,
         CASE WHEN NOT regexp_full_match(body, '\s*') AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN CAST(json_array_length(body) AS INTEGER) END AS records
  FROM feed_pages
"""

SCREEN_PAGES_SQL = f"""
WITH s AS ({_PAGE_STATUS}),
stops AS (SELECT download_id, min(page_path) AS stop_path FROM s WHERE status IN ('malformed', 'empty') GROUP BY download_id)
SELECT s.page_path, s.download_id, s.feed, s.status, s.records,
       s.status = 'ok' AS kept_quarantine,
       s.status = 'ok' AND (stops.stop_path IS NULL OR s.page_path < stops.stop_path) AS kept_stop
FROM s LEFT JOIN stops USING (download_id)
"""

AUDIT_PAGES_SQL = f"""
WITH w AS (
  SELECT download_id, feed, page_size, unnest(range(first_page, first_page + pages_requested)) AS page_number
  FROM download_runs WHERE pages_requested > 0
), s AS ({_PAGE_STATUS})
SELECT w.download_id, w.feed, CAST(w.page_number AS INTEGER) AS page_number,
       CASE WHEN s.landed_at IS NULL OR s.status = 'empty' THEN 'missing'
            WHEN s.status <> 'ok' THEN 'bad'
            WHEN s.records >= w.page_size THEN 'full' ELSE 'short' END AS status,
       CASE WHEN s.status = 'ok' THEN s.records END AS records,
       s.landed_at
FROM w LEFT JOIN s ON s.download_id = w.download_id AND s.page_number = w.page_number
"""

REFETCH_LIST_SQL = f"""
WITH a AS ({AUDIT_PAGES_SQL}),
r AS (SELECT a.*, d.started_at FROM a JOIN download_runs d USING (download_id))
SELECT feed, page_number, CAST(count(*) AS BIGINT) AS attempts,
       arg_max(status, (started_at, download_id)) AS last_status
FROM r GROUP BY feed, page_number
HAVING sum(CASE WHEN status IN ('full', 'short') THEN 1 ELSE 0 END) = 0
"""

# Reference SQL (DuckDB) for download_lateness.
DOWNLOAD_LATENESS_SQL = """
SELECT r.download_id, r.feed,
       CAST(count(p.page_path) AS BIGINT) AS pages_landed,
       CAST(count(CASE WHEN p.landed_at > r.finished_at THEN 1 END) AS BIGINT) AS late_pages,
       CAST(floor((max(epoch_us(p.landed_at)) - epoch_us(r.started_at)) / 1000000.0) AS BIGINT) AS max_delay_seconds,
       r.finished_at IS NULL AS crashed
FROM download_runs r LEFT JOIN feed_pages p ON p.download_id = r.download_id
GROUP BY r.download_id, r.feed, r.started_at, r.finished_at
"""

# Reference SQL (DuckDB) for every column of read_json_pages except density, whose number literals DuckDB
# re-renders; flags keep their JSON literals (strings quoted) and strings their decoded text.
READ_JSON_PAGES_FIELDS_SQL = """
WITH p AS (SELECT page_path, body FROM feed_pages WHERE feed = 'flavors' AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (
  SELECT page_path, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM p)
)
SELECT page_path, position, json_extract_string(rec, '$.mix_sid') AS mix_sid,
       CASE WHEN json_type(rec, '$.vendor') = 'OBJECT' THEN json_extract_string(rec, '$.vendor.mix_sid') END AS vendor_mix_sid,
       json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.slug') AS slug,
       CASE WHEN json_type(rec, '$.confirmed') <> 'NULL' THEN CAST(json_extract(rec, '$.confirmed') AS VARCHAR) END AS confirmed,
       CASE WHEN json_type(rec, '$.rejected') <> 'NULL' THEN CAST(json_extract(rec, '$.rejected') AS VARCHAR) END AS rejected
FROM e WHERE json_type(rec) = 'OBJECT'
"""

FLAVOR_COLUMNS = ["page_path", "position", "mix_sid", "vendor_mix_sid", "name", "slug", "density", "confirmed", "rejected"]
VENDOR_COLUMNS = ["page_path", "position", "landed_at", "id", "mix_sid", "name", "slug", "abbreviation", "website"]


PAGE_META = ("download_id", "page_number", "landed_at")


def _page_meta(pages: DataFrame, meta=PAGE_META) -> DataFrame:
    return pages.select("page_path", *meta, "feed", "body")


def screen_pages(pages: DataFrame) -> DataFrame:
    """Labels every page ``ok``, ``empty``, ``not_array`` or ``malformed`` and marks what each bad-page policy keeps.

    ``kept_quarantine`` keeps every ok page. ``kept_stop`` replays the scan-and-stop
    policy per download run: pages in path order, the scan ending at the first
    malformed or empty page. The stop point is one aggregate row per run, joined
    back, so no run's pages are gathered into one task.
    """
    work_root(pages.sparkSession)
    # Both sides of the join below read these small rows, so each page is scanned once.
    status = jp.page_status(pages.select("page_path", "download_id", "feed", "body")).checkpoint(eager=True)
    stops = (
        status.where(F.col("status").isin(jp.MALFORMED, jp.EMPTY))
        .groupBy("download_id")
        .agg(F.min("page_path").alias("stop_path"))
    )
    return (
        status.join(stops, "download_id", "left")
        .select(
            "page_path",
            "download_id",
            "feed",
            "status",
            "records",
            (F.col("status") == jp.OK).alias("kept_quarantine"),
            (
                (F.col("status") == jp.OK)
                & (F.col("stop_path").isNull() | (F.col("page_path") < F.col("stop_path")))
            ).alias("kept_stop"),
        )
    )


def flavor_records(pages: DataFrame, keep_raw: bool = False, meta=PAGE_META) -> DataFrame:
    """Every JSON-object element of well-formed flavor pages, with the page columns in ``meta`` and override fields.

    Only the columns asked for cross into the scanner, since column pruning stops at the Python boundary.
    """
    src = _page_meta(pages, meta).where(F.col("feed") == FLAVORS).drop("feed")
    return jp.page_records(src, FLAVOR_FIELDS, keep_raw=keep_raw)


def vendor_records(pages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every JSON-object element of well-formed vendor pages, with page metadata and override fields."""
    src = _page_meta(pages).where(F.col("feed") == VENDORS).drop("feed")
    recs = jp.page_records(src, VENDOR_FIELDS, keep_raw=keep_raw)
    return recs.withColumn("id", integer_literal("id_literal"))


def identifier_pairs(pages: DataFrame) -> DataFrame:
    """(entity, api_id, mix_sid) of every record of both feeds: the API's number, as text, and the external id."""
    fields = [jp.Field("id_literal", "id", jp.LITERAL), jp.Field("mix_sid", "mix_sid")]
    records = jp.page_records(pages.select("feed", "body"), fields)
    entity = F.when(F.col("feed") == FLAVORS, "flavor").when(F.col("feed") == VENDORS, "vendor")
    return records.select(entity.alias("entity"), integer_literal("id_literal").cast("string").alias("api_id"), "mix_sid")


def read_json_pages(pages: DataFrame) -> DataFrame:
    """One row per flavor record: page path, array position and the record's fields as text or JSON literals."""
    return flavor_records(pages, meta=()).select(*FLAVOR_COLUMNS)


def read_vendor_pages(pages: DataFrame) -> DataFrame:
    """One row per vendor record, with its page's landing time and the integer ``id``."""
    return vendor_records(pages).select(*VENDOR_COLUMNS)


def audit_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """For every page each download run requested: ``full``, ``short``, ``bad`` or ``missing``.

    The requested range is generated per run with ``sequence``/``explode``; pages
    join on ``(download_id, page_number)``. Empty or blank bodies count as missing.
    """
    landed = jp.page_status(pages.select("download_id", "page_number", "landed_at", "body"))
    return audit_from_status(runs, landed)


def audit_from_status(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """The audit from page statuses ``(download_id, page_number, landed_at, status, records)``."""
    wanted = runs.select(
        "download_id",
        "feed",
        "page_size",
        F.explode(
            F.sequence(F.col("first_page"), F.col("first_page") + F.col("pages_requested") - 1)
        ).alias("page_number"),
    ).where(F.col("pages_requested") > 0)
    joined = wanted.join(landed, ["download_id", "page_number"], "left")
    status = (
        F.when(F.col("landed_at").isNull() | (F.col("status") == jp.EMPTY), F.lit("missing"))
        .when(F.col("status") != jp.OK, F.lit("bad"))
        .when(F.col("records") >= F.col("page_size"), F.lit("full"))
        .otherwise(F.lit("short"))
    )
    return joined.select(
        "download_id",
        "feed",
        F.col("page_number").cast("int").alias("page_number"),
        status.alias("status"),
        F.when(F.col("status") == jp.OK, F.col("records")).cast("int").alias("records"),
        "landed_at",
    )


def refetch_list(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages (feed, page number) that no attempt fetched as full or short, with the latest attempt's status."""
    attempts = audit.join(runs.select("download_id", "started_at"), "download_id")
    return (
        attempts.groupBy("feed", "page_number")
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.col("status").isin("full", "short").cast("int")).alias("fetched"),
            F.max_by("status", F.struct("started_at", "download_id")).alias("last_status"),
        )
        .where(F.col("fetched") == 0)
        .select("feed", "page_number", "attempts", "last_status")
    )


def download_lateness(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per download run: pages landed, pages landed after the run finished, and the largest delay."""
    per_run = pages.groupBy("download_id").agg(
        F.count("*").alias("pages_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    late = (
        pages.join(runs.select("download_id", "finished_at"), "download_id")
        .where(F.col("landed_at") > F.col("finished_at"))
        .groupBy("download_id")
        .agg(F.count("*").alias("late_pages"))
    )
    delay = F.floor(
        (F.unix_micros(F.col("last_landed")) - F.unix_micros(F.col("started_at"))) / F.lit(1_000_000)
    )
    return (
        runs.join(per_run, "download_id", "left")
        .join(late, "download_id", "left")
        .select(
            "download_id",
            "feed",
            F.coalesce("pages_landed", F.lit(0)).cast("bigint").alias("pages_landed"),
            F.coalesce("late_pages", F.lit(0)).cast("bigint").alias("late_pages"),
            delay.cast("bigint").alias("max_delay_seconds"),
            F.col("finished_at").isNull().alias("crashed"),
        )
    )
