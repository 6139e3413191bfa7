"""Analytics over feed records: versions, repeats, variants, summaries and sketches.

Every operator here is a grouped aggregate with map-side partial aggregation
(``min``/``max`` over structs for first and latest records, counts, distincts),
so a hot vendor or identifier collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.functions.values import density_double, spaced_key, truthy

RECORD_COLUMNS = ["vendor_mix_sid", "name", "slug", "density", "confirmed", "rejected"]

# Reference SQL (DuckDB) for which record wins per identifier in latest_record_per_identifier: its locator,
# landing time and copy count (the record's own values come from that page and position).
LATEST_RECORD_LOCATOR_SQL = """
WITH p AS (
  SELECT page_path, download_id, timezone('UTC', landed_at) AS landed_at, body FROM feed_pages
  WHERE feed = 'flavors' AND json_valid(body) AND json_type(body) = 'ARRAY'
), e AS (
  SELECT page_path, download_id, landed_at, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM p)
), r AS (
  SELECT *, json_extract_string(rec, '$.mix_sid') AS mix_sid FROM e WHERE json_type(rec) = 'OBJECT'
)
SELECT mix_sid, arg_max(page_path, (landed_at, download_id, page_path, position)) AS page_path,
       arg_max(position, (landed_at, download_id, page_path, position)) AS position,
       max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS versions
FROM r WHERE mix_sid IS NOT NULL GROUP BY mix_sid
"""


def latest_record_per_identifier(records: DataFrame) -> DataFrame:
    """Per ``mix_sid``: the record from the latest landed page (ties: larger download id, page path, position) and its count."""
    order = F.struct("landed_at", "download_id", "page_path", "position")
    latest = F.max_by(F.struct("page_path", "position", "landed_at", *RECORD_COLUMNS), order)
    return (
        records.where(F.col("mix_sid").isNotNull())
        .groupBy("mix_sid")
        .agg(latest.alias("r"), F.count("*").alias("versions"))
        .select("mix_sid", "r.*", "versions")
    )


def repeated_feed_records(records: DataFrame) -> DataFrame:
    """Identifiers with more than one record: copies, pages holding them, distinct versions and whether they differ."""
    return (
        records.where(F.col("mix_sid").isNotNull())
        .groupBy("mix_sid")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("page_path").alias("pages"),
            F.count_distinct(F.struct(*RECORD_COLUMNS)).alias("versions"),
        )
        .where(F.col("copies") > 1)
        .withColumn("differ", F.col("versions") > 1)
    )


def vendor_changes(vendors: DataFrame) -> DataFrame:
    """Vendor ids whose records carry more than one (name, slug, abbreviation), with the first and latest names by landing time."""
    order = F.struct("landed_at", "page_path", "position")
    return (
        vendors.where(F.col("mix_sid").isNotNull())
        .groupBy("mix_sid")
        .agg(
            F.count_distinct(F.struct("name", "slug", "abbreviation")).alias("versions"),
            F.min_by("name", order).alias("first_name"),
            F.max_by("name", order).alias("last_name"),
        )
        .where(F.col("versions") > 1)
    )


def name_variants(accepted: DataFrame) -> DataFrame:
    """Accepted flavors of one vendor whose names differ only by case or spacing."""
    rows = accepted.where(F.col("accepted") & F.col("vendor_mix_sid").isNotNull() & F.col("name").isNotNull())
    return (
        rows.groupBy("vendor_mix_sid", spaced_key("name").alias("name_key"))
        .agg(F.array_sort(F.collect_set("name")).alias("names"), F.count("*").alias("records"))
        .where(F.size("names") > 1)
    )


def vendor_flavor_summary(accepted: DataFrame) -> DataFrame:
    """Per vendor (null one group): accepted records, distinct identifiers and names, and density range and mean."""
    d = density_double("density")
    return (
        accepted.where(F.col("accepted"))
        .groupBy("vendor_mix_sid")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("mix_sid").alias("distinct_identifiers"),
            F.count_distinct("name").alias("distinct_names"),
            F.min(d).alias("min_density"),
            F.max(d).alias("max_density"),
            F.avg(d).alias("mean_density"),
        )
    )


def approx_distinct_identifiers(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct identifiers per download run, and overall (download_id null)."""
    rows = records.where(F.col("mix_sid").isNotNull())
    per_run = rows.groupBy("download_id").agg(F.approx_count_distinct("mix_sid", rsd).cast("double").alias("distinct_ids"))
    overall = rows.agg(F.approx_count_distinct("mix_sid", rsd).cast("double").alias("distinct_ids")).select(
        F.lit(None).cast("bigint").alias("download_id"), "distinct_ids"
    )
    return per_run.unionByName(overall.where(F.col("distinct_ids") > 0))


def approx_density_quantiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per vendor: approximate 10th, 50th and 90th density percentiles (rank error about 1/accuracy)."""
    d = density_double("density")
    rows = accepted.where(F.col("accepted")).select("vendor_mix_sid", d.alias("d")).where((F.col("d") >= 0) & (F.col("d") < 10))
    q = F.percentile_approx("d", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("vendor_mix_sid").agg(F.count("*").alias("n"), q.alias("q")).select(
        "vendor_mix_sid", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def heavy_vendors(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Vendors carrying at least ``share`` of all flavor records.

    Counts are exact per-vendor partial aggregates (one small row per vendor and
    partition before the shuffle), so they are well within any stated error.
    """
    total = records.count()
    counts = records.where(F.col("vendor_mix_sid").isNotNull()).groupBy("vendor_mix_sid").agg(
        F.count("*").cast("double").alias("records")
    )
    return counts.where(F.col("records") >= F.lit(share * total))


def rejected_but_listed(flavors: DataFrame, flavor_xwalk: DataFrame, supplier_id: int) -> DataFrame:
    """Skipped records whose identifier is already linked to a master flavor by the feed's supplier."""
    links = (
        flavor_xwalk.where(F.col("data_supplier_id") == supplier_id)
        .select(F.col("identifier").alias("mix_sid"), "flavor_id")
        .distinct()
    )
    return (
        flavors.where(~F.col("accepted"))
        .join(links, "mix_sid")
        .select(
            "page_path",
            "position",
            "mix_sid",
            "flavor_id",
            F.when(truthy("rejected"), F.lit("rejected")).otherwise(F.lit("unconfirmed")).alias("reason"),
        )
    )


def unseen_catalog_flavors(records: DataFrame, master: DataFrame, flavor_xwalk: DataFrame, supplier_id: int) -> DataFrame:
    """Master flavors linked to the supplier none of whose identifiers appears in any landed record."""
    links = flavor_xwalk.where(F.col("data_supplier_id") == supplier_id).select("flavor_id", "identifier").distinct()
    seen = records.where(F.col("mix_sid").isNotNull()).select(F.col("mix_sid").alias("identifier")).distinct()
    seen = seen.withColumn("_seen", F.lit(1))
    per_master = (
        links.join(seen, "identifier", "left")
        .groupBy("flavor_id")
        .agg(F.count("*").alias("links"), F.max("_seen").alias("_seen"))
        .where(F.col("_seen").isNull())
    )
    return master.join(per_master, F.col("id") == F.col("flavor_id")).select("id", "vendor_id", "name", "links")
