"""Links carried from one supplier's identifiers to another's.

A feed record may hold two external ids of the same thing. Where the crosswalk
knows only one of them, the other gets a link to the same master row, so a product
that was renamed is matched instead of inserted again. Where it knows both and
they lead to different master rows, the contradiction is reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.operators.staging import IDENTIFIER_PAIRS_SQL

API_SUPPLIER, FEED_SUPPLIER = 1, 2

UNKNOWN, ADD_FEED_LINK, ADD_API_LINK, AGREE, CONFLICT = "unknown", "add_feed_link", "add_api_link", "agree", "conflict"


# Reference SQL (DuckDB) for the status of each pair of identifiers.
BRIDGE_IDENTIFIERS_SQL = f"""
WITH p AS (SELECT DISTINCT entity, api_id, mix_sid FROM ({IDENTIFIER_PAIRS_SQL}) WHERE api_id IS NOT NULL AND mix_sid IS NOT NULL),
x AS (
  SELECT 'vendor' AS entity, vendor_id AS master, data_supplier_id AS supplier, identifier FROM vendor_identifier
  UNION ALL SELECT 'flavor', flavor_id, data_supplier_id, identifier FROM flavor_identifier
),
a AS (SELECT entity, identifier AS api_id, min(master) AS api_master FROM x WHERE supplier = 1 GROUP BY ALL),
f AS (SELECT entity, identifier AS mix_sid, min(master) AS feed_master FROM x WHERE supplier = 2 GROUP BY ALL),
s AS (
  SELECT DISTINCT one.entity, one.identifier AS api_id, two.identifier AS mix_sid, true AS shared
  FROM x one JOIN x two ON one.entity = two.entity AND one.master = two.master AND one.supplier = 1 AND two.supplier = 2
)
SELECT entity, api_id, mix_sid, api_master, feed_master,
       CASE WHEN api_master IS NULL AND feed_master IS NULL THEN 'unknown' WHEN feed_master IS NULL THEN 'add_feed_link'
            WHEN api_master IS NULL THEN 'add_api_link' WHEN shared THEN 'agree' ELSE 'conflict' END AS status
FROM p LEFT JOIN a USING (entity, api_id) LEFT JOIN f USING (entity, mix_sid) LEFT JOIN s USING (entity, api_id, mix_sid)
"""


@dataclass
class Bridged:
    pairs: DataFrame  # (api_id, mix_sid, api_master, feed_master, status), one row for each pair of identifiers
    crosswalk: DataFrame  # the crosswalk with the added links


def bridge_crosswalk(pairs: DataFrame, crosswalk: DataFrame, id_column: str) -> Bridged:
    """Judges each distinct pair of (api_id, mix_sid) by ``crosswalk``, and adds the links that follow.

    A pair agrees if any master row is linked to both identifiers. Pairs with a null
    don't count. An added link stands once, however many pairs call for it.
    """
    pairs = pairs.where("api_id is not null and mix_sid is not null").select("api_id", "mix_sid").distinct()
    links = crosswalk.select(F.col(id_column).alias("master"), "data_supplier_id", "identifier").distinct()
    api = links.where(F.col("data_supplier_id") == API_SUPPLIER).select(F.col("identifier").alias("api_id"), "master")
    feed = links.where(F.col("data_supplier_id") == FEED_SUPPLIER).select(F.col("identifier").alias("mix_sid"), "master")
    # Both identifiers' masters meet through equal keys, never as all combinations of an identifier's links.
    shared = pairs.join(api, "api_id").join(feed, ["mix_sid", "master"], "left_semi").select("api_id", "mix_sid").distinct().withColumn("_shared", F.lit(True))
    known = (
        pairs.join(api.groupBy("api_id").agg(F.min("master").alias("api_master")), "api_id", "left")
        .join(feed.groupBy("mix_sid").agg(F.min("master").alias("feed_master")), "mix_sid", "left")
        .join(shared, ["api_id", "mix_sid"], "left")
    )
    status = (
        F.when(F.col("api_master").isNull() & F.col("feed_master").isNull(), UNKNOWN)
        .when(F.col("feed_master").isNull(), ADD_FEED_LINK)
        .when(F.col("api_master").isNull(), ADD_API_LINK)
        .when(F.col("_shared"), AGREE)
        .otherwise(CONFLICT)
    )
    judged = known.select("api_id", "mix_sid", "api_master", "feed_master", status.alias("status")).checkpoint()

    def added(wanted: str, master: str, supplier: int, identifier: str) -> DataFrame:
        return judged.where(F.col("status") == wanted).select(
            F.col(master).alias(id_column), F.lit(supplier).cast("int").alias("data_supplier_id"), F.col(identifier).alias("identifier")
        )

    new = added(ADD_FEED_LINK, "api_master", FEED_SUPPLIER, "mix_sid").unionByName(added(ADD_API_LINK, "feed_master", API_SUPPLIER, "api_id"))
    return Bridged(judged, crosswalk.select(id_column, "data_supplier_id", "identifier").unionByName(new.distinct()))
