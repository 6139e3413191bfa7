"""From feed records to validated staging rows.

The feed names each flavor's vendor by the vendor's external id. Only accepted
flavors (confirmed and not rejected) are staged, only the vendors they name are
staged (a semi-join reduction), each vendor from its first record in feed order.
Staged rows are then checked against the staging widths, the density type and
the staging primary key; rows that break a rule are set aside, not loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sapor.functions.values import density_overflow, is_numeric_literal, truthy

VENDOR = "vendor"
FLAVOR = "flavor"

NAME_WIDTH = 200
CODE_WIDTH = 5

# Reference SQL (DuckDB, tables as views under their names) for the staging queries below.
# DuckDB's JSON functions flatten the pages independently of the scanner used here.
_ELEMENTS = """
  SELECT page_path, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || i || ']') AS rec, feed,
         timezone('UTC', landed_at) AS landed_at
  FROM (SELECT page_path, feed, body, landed_at, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
        FROM feed_pages WHERE json_valid(body) AND json_type(body) = 'ARRAY')
"""
_FLAVORS = f"""
  SELECT page_path, position,
         json_extract_string(rec, '$.mix_sid') AS mix_sid,
         json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.slug') AS slug,
         json_type(rec, '$.density') AS density_type, json_extract(rec, '$.density') AS density_json,
         json_extract_string(rec, '$.density') AS density_text,
         CASE WHEN json_type(rec, '$.vendor') = 'OBJECT' THEN json_extract_string(rec, '$.vendor.mix_sid') END AS vendor_mix_sid,
         json_extract(rec, '$.confirmed') AS c, json_extract(rec, '$.rejected') AS j
  FROM ({_ELEMENTS}) WHERE feed = 'flavors' AND json_type(rec) = 'OBJECT'
"""
_VENDORS = f"""
  SELECT page_path, position, landed_at, json_extract_string(rec, '$.mix_sid') AS mix_sid,
         CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(rec, '$.id') AS BIGINT) END AS id,
         json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.slug') AS slug,
         json_extract_string(rec, '$.abbreviation') AS abbreviation,
         json_extract_string(rec, '$.website') AS website
  FROM ({_ELEMENTS}) WHERE feed = 'vendors' AND json_type(rec) = 'OBJECT'
"""

# The two external ids that each record holds, as text.
IDENTIFIER_PAIRS_SQL = f"""
SELECT CASE feed WHEN 'flavors' THEN 'flavor' WHEN 'vendors' THEN 'vendor' END AS entity,
       CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(rec, '$.id') END AS api_id,
       json_extract_string(rec, '$.mix_sid') AS mix_sid
FROM ({_ELEMENTS}) WHERE json_type(rec) = 'OBJECT'
"""


def _truthy_sql(lit: str) -> str:
    return (
        f"(CASE WHEN {lit} IS NULL OR {lit} IN ('null', 'false') THEN false WHEN {lit} = 'true' THEN true "
        f"WHEN {lit} LIKE '\"%' THEN {lit} <> '\"\"' WHEN {lit} LIKE '{{%' OR {lit} LIKE '[%' THEN true "
        f"ELSE coalesce(TRY_CAST({lit} AS DOUBLE) <> 0, false) END)"
    )


_ACCEPTED = f"SELECT *, {_truthy_sql('c')} AND NOT {_truthy_sql('j')} AS accepted FROM ({_FLAVORS})"

FILTER_ACCEPTED_SQL = f"SELECT page_path, position, mix_sid, accepted FROM ({_ACCEPTED})"

LOOKUP_FIRST_SQL = f"""
SELECT mix_sid, page_path, position, id, name, slug, abbreviation, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY mix_sid ORDER BY page_path, position) AS rn,
         count(*) OVER (PARTITION BY mix_sid) AS copies
  FROM ({_VENDORS}) WHERE mix_sid IS NOT NULL
) WHERE rn = 1
"""

FIND_ORPHANS_SQL = f"""
SELECT page_path, position, mix_sid, vendor_mix_sid,
       CASE WHEN vendor_mix_sid IS NULL THEN 'no_vendor' ELSE 'unknown_vendor' END AS reason
FROM ({_ACCEPTED})
WHERE accepted AND (vendor_mix_sid IS NULL
      OR vendor_mix_sid NOT IN (SELECT mix_sid FROM ({_VENDORS}) WHERE mix_sid IS NOT NULL))
"""

READ_VENDOR_PAGES_SQL = f"SELECT page_path, position, landed_at, id, mix_sid, name, slug, abbreviation, website FROM ({_VENDORS})"

_STAGED_VENDORS = f"""
  SELECT f.mix_sid AS identifier, f.name, f.slug, f.abbreviation AS code, f.page_path, f.position
  FROM ({LOOKUP_FIRST_SQL}) f
  WHERE f.mix_sid IN (SELECT vendor_mix_sid FROM ({_ACCEPTED}) WHERE accepted AND vendor_mix_sid IS NOT NULL)
"""

STAGE_VENDORS_SQL = f"SELECT identifier, name, slug, code, page_path, position FROM ({_STAGED_VENDORS})"

CHECK_KEYS_SQL = f"""
WITH sf AS (
  SELECT page_path, position, mix_sid AS identifier FROM ({_ACCEPTED})
  WHERE accepted AND vendor_mix_sid IN (SELECT identifier FROM ({_STAGED_VENDORS}))
), sv AS (SELECT page_path, position, identifier FROM ({_STAGED_VENDORS})),
s AS (SELECT 'flavor' AS entity, * FROM sf UNION ALL SELECT 'vendor', * FROM sv),
c AS (SELECT entity, identifier, count(*) AS copies FROM s WHERE identifier IS NOT NULL GROUP BY entity, identifier)
SELECT s.entity, s.page_path, s.position, s.identifier, 'null_identifier' AS problem, CAST(NULL AS BIGINT) AS copies
FROM s WHERE s.identifier IS NULL
UNION ALL
SELECT s.entity, s.page_path, s.position, s.identifier, 'repeated_identifier', CAST(c.copies AS BIGINT)
FROM s JOIN c ON c.entity = s.entity AND c.identifier = s.identifier WHERE c.copies > 1
"""

VENDOR_CHANGES_SQL = f"""
SELECT mix_sid, CAST(count(DISTINCT (name, slug, abbreviation)) AS BIGINT) AS versions,
       arg_min_null(name, (landed_at, page_path, position)) AS first_name,
       arg_max_null(name, (landed_at, page_path, position)) AS last_name
FROM ({_VENDORS}) WHERE mix_sid IS NOT NULL
GROUP BY mix_sid HAVING count(DISTINCT (name, slug, abbreviation)) > 1
"""

REJECTED_BUT_LISTED_SQL = f"""
SELECT a.page_path, a.position, a.mix_sid, x.flavor_id,
       CASE WHEN {_truthy_sql('a.j')} THEN 'rejected' ELSE 'unconfirmed' END AS reason
FROM ({_ACCEPTED}) a
JOIN (SELECT DISTINCT identifier, flavor_id FROM flavor_identifier WHERE data_supplier_id = 2) x ON x.identifier = a.mix_sid
WHERE NOT a.accepted
"""

UNSEEN_CATALOG_FLAVORS_SQL = f"""
WITH l AS (SELECT DISTINCT flavor_id, identifier FROM flavor_identifier WHERE data_supplier_id = 2),
seen AS (SELECT DISTINCT mix_sid FROM ({_FLAVORS}) WHERE mix_sid IS NOT NULL)
SELECT f.id, f.vendor_id, f.name, CAST(count(*) AS BIGINT) AS links
FROM catalog_flavor f JOIN l ON l.flavor_id = f.id
GROUP BY f.id, f.vendor_id, f.name
HAVING sum(CASE WHEN l.identifier IN (SELECT mix_sid FROM seen) THEN 1 ELSE 0 END) = 0
"""

DIRECT_VENDOR_INSERT_SQL = f"""
WITH v AS (SELECT * FROM ({_VENDORS})),
firsts AS (SELECT id, min((page_path, position)) AS fp FROM v WHERE id IS NOT NULL GROUP BY id),
r AS (
  SELECT v.page_path, v.position, v.id,
         CASE WHEN v.id IS NULL THEN 'null_id'
              WHEN v.id IN (SELECT id FROM catalog_vendor) THEN 'existing_id'
              WHEN (v.page_path, v.position) <> firsts.fp THEN 'repeated_id' END AS reason
  FROM v LEFT JOIN firsts ON firsts.id = v.id
)
SELECT page_path, position, id, CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END AS status, reason FROM r
"""

_DECIMAL_RE = r"^[\t\n\x0B\f\r ]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*$"
_DENSITY_NUMBER = (
    "CASE WHEN density_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN density_json "
    f"WHEN density_type = 'VARCHAR' AND regexp_matches(density_text, '{_DECIMAL_RE}') THEN trim(density_text, ' \t\n\x0B\f\r') END"
)

ENFORCE_TYPES_SQL = f"""
WITH sv AS (SELECT * FROM ({_STAGED_VENDORS})),
sf AS (
  SELECT page_path, position, mix_sid AS identifier, vendor_mix_sid AS vendor_identifier, name, slug,
         density_type, {_DENSITY_NUMBER} AS num
  FROM ({_ACCEPTED}) WHERE accepted AND vendor_mix_sid IN (SELECT identifier FROM sv)
),
r AS (
  SELECT 'vendor' AS entity, page_path, position, identifier,
         list_filter([CASE WHEN length(name) > 200 THEN 'name_too_long' END,
                      CASE WHEN length(slug) > 200 THEN 'slug_too_long' END,
                      CASE WHEN length(code) > 5 THEN 'code_too_long' END], lambda x: x IS NOT NULL) AS reasons
  FROM sv
  UNION ALL
  SELECT 'flavor', page_path, position, identifier,
         list_filter([CASE WHEN length(name) > 200 THEN 'name_too_long' END,
                      CASE WHEN length(slug) > 200 THEN 'slug_too_long' END,
                      CASE WHEN length(vendor_identifier) > 200 THEN 'vendor_identifier_too_long' END,
                      CASE WHEN density_type IS NOT NULL AND density_type <> 'NULL' AND num IS NULL THEN 'density_not_numeric' END,
                      CASE WHEN num IS NOT NULL AND (TRY_CAST(num AS DECIMAL(38, 18)) IS NULL
                                OR abs(round(TRY_CAST(num AS DECIMAL(38, 18)), 4)) >= 10) THEN 'density_overflow' END],
                     lambda x: x IS NOT NULL)
  FROM sf
)
SELECT * FROM r WHERE len(reasons) > 0
"""

VENDOR_FLAVOR_SUMMARY_SQL = f"""
SELECT vendor_mix_sid, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT mix_sid) AS BIGINT) AS distinct_identifiers,
       CAST(count(DISTINCT name) AS BIGINT) AS distinct_names,
       min(TRY_CAST(num AS DOUBLE)) AS min_density, max(TRY_CAST(num AS DOUBLE)) AS max_density,
       avg(TRY_CAST(num AS DOUBLE)) AS mean_density
FROM (SELECT *, {_DENSITY_NUMBER} AS num FROM ({_ACCEPTED})) WHERE accepted
GROUP BY vendor_mix_sid
"""

NAME_VARIANTS_SQL = rf"""
SELECT vendor_mix_sid, name_key, list_sort(list(DISTINCT name)) AS names, CAST(count(*) AS BIGINT) AS records
FROM (
  SELECT vendor_mix_sid, name,
         trim(regexp_replace(lower(name), '[\t\n\x0B\f\r \p{{Z}}\x{{180E}}]+', ' ', 'g')) AS name_key
  FROM ({_ACCEPTED}) WHERE accepted AND vendor_mix_sid IS NOT NULL AND name IS NOT NULL
)
GROUP BY vendor_mix_sid, name_key HAVING count(DISTINCT name) > 1
"""

HEAVY_VENDORS_SQL = f"""
SELECT vendor_mix_sid, CAST(count(*) AS DOUBLE) AS records FROM ({_FLAVORS})
WHERE vendor_mix_sid IS NOT NULL
GROUP BY vendor_mix_sid
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ({_FLAVORS}))
"""

REFERENCED_PARENTS_SQL = f"""
SELECT vendor_mix_sid, CAST(count(*) AS BIGINT) AS accepted_flavors,
       vendor_mix_sid IN (SELECT mix_sid FROM ({_VENDORS}) WHERE mix_sid IS NOT NULL) AS has_vendor_record
FROM ({_ACCEPTED}) WHERE accepted AND vendor_mix_sid IS NOT NULL
GROUP BY vendor_mix_sid
"""


STAGED_VENDOR_COLUMNS = ["identifier", "name", "slug", "code", "page_path", "position"]
STAGED_FLAVOR_COLUMNS = ["page_path", "position", "identifier", "vendor_identifier", "name", "slug", "density"]


def filter_accepted(flavors: DataFrame) -> DataFrame:
    """Adds ``accepted`` = truthy(confirmed) and not truthy(rejected)."""
    return flavors.withColumn("accepted", truthy("confirmed") & ~truthy("rejected"))


def lookup_first(vendors: DataFrame) -> DataFrame:
    """Per non-null vendor ``mix_sid``: its first record in feed order (page path, then position) and its copy count.

    ``min`` over a struct led by ``(page_path, position)`` is a partial
    aggregate, so repeated vendors collapse map-side before the shuffle.
    """
    first = F.min(
        F.struct(
            "page_path",
            "position",
            "id",
            "name",
            "slug",
            "abbreviation",
            "identifier_field",
            "has_identifier",
            "code_field",
            "has_code",
        )
    )
    return (
        vendors.where(F.col("mix_sid").isNotNull())
        .groupBy("mix_sid")
        .agg(first.alias("r"), F.count("*").alias("copies"))
        .select("mix_sid", "r.*", "copies")
    )


def referenced_parents(accepted: DataFrame, vendors: DataFrame) -> DataFrame:
    """Distinct vendor ids named by accepted flavors, with their count and whether the vendor feed has them."""
    named = (
        accepted.where(F.col("accepted") & F.col("vendor_mix_sid").isNotNull())
        .groupBy("vendor_mix_sid")
        .agg(F.count("*").alias("accepted_flavors"))
    )
    known = vendors.where(F.col("mix_sid").isNotNull()).select(F.col("mix_sid").alias("vendor_mix_sid")).distinct()
    known = known.withColumn("has_vendor_record", F.lit(True))
    return named.join(known, "vendor_mix_sid", "left").select(
        "vendor_mix_sid",
        "accepted_flavors",
        F.coalesce("has_vendor_record", F.lit(False)).alias("has_vendor_record"),
    )


def stage_vendors(accepted: DataFrame, first_vendors: DataFrame) -> DataFrame:
    """One staged vendor per vendor id named by an accepted flavor, from its first vendor record.

    A record's own ``identifier`` or ``code`` field, when present, wins over
    ``mix_sid`` and ``abbreviation``.
    """
    named = (
        accepted.where(F.col("accepted") & F.col("vendor_mix_sid").isNotNull())
        .select(F.col("vendor_mix_sid").alias("mix_sid"))
        .distinct()
    )
    return named.join(first_vendors, "mix_sid").select(
        F.when(F.col("has_identifier"), F.col("identifier_field")).otherwise(F.col("mix_sid")).alias("identifier"),
        "name",
        "slug",
        F.when(F.col("has_code"), F.col("code_field")).otherwise(F.col("abbreviation")).alias("code"),
        "page_path",
        "position",
    )


def stage_flavors(accepted: DataFrame, staged_vendors: DataFrame) -> DataFrame:
    """Accepted flavors whose vendor is staged, in the staging shape (density still a JSON literal)."""
    vendor_ids = staged_vendors.select(F.col("identifier").alias("vendor_mix_sid"))
    return (
        accepted.where(F.col("accepted"))
        .join(vendor_ids, "vendor_mix_sid", "left_semi")
        .select(
            "page_path",
            "position",
            F.when(F.col("has_identifier"), F.col("identifier_field")).otherwise(F.col("mix_sid")).alias("identifier"),
            F.col("vendor_mix_sid").alias("vendor_identifier"),
            "name",
            "slug",
            "density",
        )
    )


def find_orphans(accepted: DataFrame, vendors: DataFrame) -> DataFrame:
    """Accepted flavors whose vendor is missing (``no_vendor``) or matches no vendor record (``unknown_vendor``)."""
    acc = accepted.where(F.col("accepted"))
    known = vendors.where(F.col("mix_sid").isNotNull()).select(F.col("mix_sid").alias("vendor_mix_sid")).distinct()
    no_vendor = acc.where(F.col("vendor_mix_sid").isNull()).withColumn("reason", F.lit("no_vendor"))
    unknown = (
        acc.where(F.col("vendor_mix_sid").isNotNull())
        .join(known, "vendor_mix_sid", "left_anti")
        .withColumn("reason", F.lit("unknown_vendor"))
    )
    cols = ["page_path", "position", "mix_sid", "vendor_mix_sid", "reason"]
    return no_vendor.select(*cols).unionByName(unknown.select(*cols))


def _too_long(col: str, width: int, reason: str) -> Column:
    return F.when(F.length(col) > width, F.lit(reason))


def _reasons(*checks: Column) -> Column:
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def vendor_type_reasons() -> Column:
    return _reasons(
        _too_long("name", NAME_WIDTH, "name_too_long"),
        _too_long("slug", NAME_WIDTH, "slug_too_long"),
        _too_long("code", CODE_WIDTH, "code_too_long"),
    )


def flavor_type_reasons() -> Column:
    density = F.col("density")
    return _reasons(
        _too_long("name", NAME_WIDTH, "name_too_long"),
        _too_long("slug", NAME_WIDTH, "slug_too_long"),
        _too_long("vendor_identifier", NAME_WIDTH, "vendor_identifier_too_long"),
        F.when(density.isNotNull() & (density != "null") & ~is_numeric_literal(density), F.lit("density_not_numeric")),
        F.when(density_overflow(density), F.lit("density_overflow")),
    )


def enforce_types(staged_vendors: DataFrame, staged_flavors: DataFrame) -> DataFrame:
    """Staged rows breaking a width or the ``numeric(5,4)`` density type, with every broken rule in order."""
    cols = ["entity", "page_path", "position", "identifier", "reasons"]
    v = staged_vendors.select(F.lit(VENDOR).alias("entity"), "*", vendor_type_reasons().alias("reasons"))
    f = staged_flavors.select(F.lit(FLAVOR).alias("entity"), "*", flavor_type_reasons().alias("reasons"))
    return v.select(*cols).unionByName(f.select(*cols)).where(F.size("reasons") > 0)


def _key_problems(staged: DataFrame, entity: str) -> DataFrame:
    repeats = (
        staged.where(F.col("identifier").isNotNull())
        .groupBy("identifier")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    nulls = staged.where(F.col("identifier").isNull()).select(
        "page_path", "position", "identifier", F.lit("null_identifier").alias("problem"), F.lit(None).cast("bigint").alias("copies")
    )
    repeated = staged.join(repeats, "identifier").select(
        "page_path", "position", "identifier", F.lit("repeated_identifier").alias("problem"), "copies"
    )
    return nulls.unionByName(repeated).select(F.lit(entity).alias("entity"), "*")


def check_keys(staged_vendors: DataFrame, staged_flavors: DataFrame) -> DataFrame:
    """Staged rows whose identifier is null or shared with another staged row of the same entity."""
    return _key_problems(staged_vendors, VENDOR).unionByName(_key_problems(staged_flavors, FLAVOR))


def without_listed(staged: DataFrame, entity: str, *listings: DataFrame) -> DataFrame:
    """Staged rows of ``entity`` not named (by page path and position) in any listing."""
    out = staged
    for listing in listings:
        bad = listing.where(F.col("entity") == entity).select("page_path", "position")
        out = out.join(bad, ["page_path", "position"], "left_anti")
    return out


@dataclass
class Staging:
    """Everything the loader derives from one feed before touching the catalog."""

    flavors: DataFrame  # every flavor record, with ``accepted``
    vendors: DataFrame  # every vendor record
    first_vendors: DataFrame
    staged_vendors: DataFrame
    staged_flavors: DataFrame
    orphans: DataFrame
    type_errors: DataFrame
    key_problems: DataFrame

    @property
    def valid_vendors(self) -> DataFrame:
        return without_listed(self.staged_vendors, VENDOR, self.type_errors, self.key_problems)

    @property
    def valid_flavors(self) -> DataFrame:
        return without_listed(self.staged_flavors, FLAVOR, self.type_errors, self.key_problems)


def stage(flavor_records: DataFrame, vendor_records: DataFrame, checkpoint: bool = False) -> Staging:
    """Runs acceptance, vendor lookup, staging and validation over one feed.

    With ``checkpoint`` each step's rows are stored once, instead of being derived again by all that read them.
    """
    stored = (lambda df: df.checkpoint(eager=True)) if checkpoint else (lambda df: df)
    flavors = filter_accepted(flavor_records)
    first = lookup_first(vendor_records)
    sv = stored(stage_vendors(flavors, first))
    sf = stored(stage_flavors(flavors, sv))
    return Staging(
        flavors=flavors,
        vendors=vendor_records,
        first_vendors=first,
        staged_vendors=sv,
        staged_flavors=sf,
        orphans=stored(find_orphans(flavors, vendor_records)),
        type_errors=stored(enforce_types(sv, sf)),
        key_problems=stored(check_keys(sv, sf)),
    )


def quarantine_rows(staging: Staging) -> DataFrame:
    """Every accepted row set aside as orphan or invalid, with all its reasons sorted and distinct."""
    orphans = staging.orphans.select(
        F.lit(FLAVOR).alias("entity"), "page_path", "position", F.col("mix_sid").alias("identifier"), F.array("reason").alias("reasons")
    )
    types = staging.type_errors.select("entity", "page_path", "position", "identifier", "reasons")
    keys = staging.key_problems.select("entity", "page_path", "position", "identifier", F.array("problem").alias("reasons"))
    return (
        orphans.unionByName(types)
        .unionByName(keys)
        .groupBy("entity", "page_path", "position")
        .agg(
            F.first("identifier", ignorenulls=True).alias("identifier"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
        )
    )
