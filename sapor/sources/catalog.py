"""The master catalog: two master tables and their crosswalks, read and written as versions.

Parquet has no ``MERGE``; every load derives new tables and writes them as a new
version folder. A version counts only once its completion marker exists, and
the marker is written after all four tables, so a failed load leaves the
previous version in use and readers never see half a catalog.

A version may also hold just the rows that a load changed. Its marker then names the
full version that it rests on and the change sets in between, and reading merges
them. After ``FOLDED`` change sets, they are folded into a new full version.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sapor.sources import once

VENDOR_TABLE = "catalog_vendor"
FLAVOR_TABLE = "catalog_flavor"
VENDOR_XWALK = "vendor_identifier"
FLAVOR_XWALK = "flavor_identifier"
TABLES = (VENDOR_TABLE, FLAVOR_TABLE, VENDOR_XWALK, FLAVOR_XWALK)
MASTERS = (VENDOR_TABLE, FLAVOR_TABLE)
COMPLETE = "_complete"
#: Where full versions that change sets rest on are kept.
BASES = "_bases"
#: Change sets that are read together at most.
FOLDED = 24
#: Whether a changed master row was inserted or updated.
CHANGE = "change"

VENDOR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)
FLAVOR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("density", T.DecimalType(5, 4)),
    ]
)
VENDOR_XWALK_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("data_supplier_id", T.IntegerType()),
        T.StructField("identifier", T.StringType()),
    ]
)
FLAVOR_XWALK_SCHEMA = T.StructType(
    [
        T.StructField("flavor_id", T.LongType()),
        T.StructField("data_supplier_id", T.IntegerType()),
        T.StructField("identifier", T.StringType()),
    ]
)
SCHEMAS = {
    VENDOR_TABLE: VENDOR_SCHEMA,
    FLAVOR_TABLE: FLAVOR_SCHEMA,
    VENDOR_XWALK: VENDOR_XWALK_SCHEMA,
    FLAVOR_XWALK: FLAVOR_XWALK_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects and casts to the table's schema, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Catalog:
    vendor: DataFrame
    flavor: DataFrame
    vendor_identifier: DataFrame
    flavor_identifier: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            VENDOR_TABLE: self.vendor,
            FLAVOR_TABLE: self.flavor,
            VENDOR_XWALK: self.vendor_identifier,
            FLAVOR_XWALK: self.flavor_identifier,
        }[name]

    def conformed(self) -> "Catalog":
        return Catalog(*[conform(self.table(t), SCHEMAS[t]) for t in TABLES])


def empty_catalog(spark: SparkSession) -> Catalog:
    """A first load starts from empty, typed tables."""
    return Catalog(*[spark.createDataFrame([], SCHEMAS[t]) for t in TABLES])


def catalog_from_folder(spark: SparkSession, folder: str) -> Catalog:
    """Reads ``<folder>/<table>.parquet`` (the layout the prior catalog is delivered in)."""
    base = folder.rstrip("/")
    return Catalog(*[conform(spark.read.parquet(f"{base}/{t}.parquet"), SCHEMAS[t]) for t in TABLES])


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete version folders under ``root``, oldest first (names sort by version)."""
    root = root.rstrip("/")
    return [n for n in once.children(spark, root) if once.committed_marker(spark, f"{root}/{n}", COMPLETE)]


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{version}"


def write_catalog(catalog: Catalog, root: str, version: str, extras: dict[str, DataFrame] | None = None) -> str:
    """Writes the four tables into a fresh attempt folder of ``version``, then the version's completion marker.

    Nothing is overwritten: each attempt gets its own folder, and the marker
    (written last, naming the attempt and its row counts) is what publishes the
    version. A replay of a version that is already complete writes nothing.
    ``extras`` are further tables (such as the load's outcomes) published with it.
    """
    spark = catalog.vendor.sparkSession
    vpath = version_path(root, version)
    if once.committed_marker(spark, vpath, COMPLETE):
        return attempt_path(spark, root, version)
    attempt = uuid.uuid4().hex
    apath = f"{vpath}/{attempt}"
    tables = {t: conform(catalog.table(t), SCHEMAS[t]) for t in TABLES}
    once.write_together({f"{apath}/{name}": df for name, df in (tables | (extras or {})).items()})
    _publish(spark, vpath, attempt, [f"{version}/{attempt}"])
    return attempt_path(spark, root, version)


def _publish(spark: SparkSession, vpath: str, attempt: str, sets: list[str]) -> None:
    """Writes the completion marker of ``attempt``, which rests on ``sets``: a full version and change sets, its own last."""
    written = [spark.read.schema(SCHEMAS[t]).parquet(f"{vpath}/{attempt}/{t}").select(F.lit(t).alias("t")) for t in TABLES]
    found = {r["t"]: r["count"] for r in reduce(DataFrame.unionByName, written).groupBy("t").count().collect()}
    note = {"rows": {t: found.get(t, 0) for t in TABLES}, "sets": sets}
    once.commit(spark, f"{vpath}/{COMPLETE}-{attempt}", json.dumps(note))


def _sets(spark: SparkSession, root: str, version: str) -> list[str]:
    vpath = version_path(root, version)
    marker = once.committed_marker(spark, vpath, COMPLETE)
    if not marker:
        raise FileNotFoundError(f"catalog version {vpath} is not complete")
    return json.loads(once.read_note(spark, marker))["sets"]


def write_changes(changes: Catalog, before: str, root: str, version: str, extras: dict[str, DataFrame] | None = None) -> str:
    """Writes ``version`` as the rows that changed since the version ``before``, both under ``root``; returns its folder.

    ``changes`` holds master rows as they are afterwards, each with ``change`` (inserted or
    updated), and the links that were added. Like a full version it is published by a
    marker written last, and a replay writes nothing.
    """
    spark = changes.vendor.sparkSession
    vpath = version_path(root, version)
    if once.committed_marker(spark, vpath, COMPLETE):
        return attempt_path(spark, root, version)
    sets = _sets(spark, root, before)
    if len(sets) > FOLDED:
        write_catalog(read_version(spark, root, before), root, f"{BASES}/{before}")
        sets = _sets(spark, root, f"{BASES}/{before}")
    attempt = uuid.uuid4().hex
    tables = {}
    for t in TABLES:
        kept = [CHANGE] if t in MASTERS else []
        rows = changes.table(t).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[t].fields], *kept)
        tables[t] = rows.withColumn("_set", F.lit(len(sets)))
    once.write_together({f"{vpath}/{attempt}/{name}": df for name, df in (tables | (extras or {})).items()})
    _publish(spark, vpath, attempt, [*sets, f"{version}/{attempt}"])
    return attempt_path(spark, root, version)


def _merged(spark: SparkSession, root: str, sets: list[str], table: str) -> DataFrame:
    """A table as a full version and the change sets after it leave it."""
    schema = SCHEMAS[table]
    columns = schema.fieldNames()
    # With the columns given, no Spark job has to look them up in the files.
    base = spark.read.schema(schema).parquet(f"{root}/{sets[0]}/{table}")
    if len(sets) == 1:
        return base
    changed = spark.read.schema(T.StructType([*schema, T.StructField("_set", T.IntegerType())])).parquet(*(f"{root}/{s}/{table}" for s in sets[1:]))
    if table not in MASTERS:
        return base.unionByName(changed.select(*columns))
    latest = changed.groupBy("id").agg(F.max_by(F.struct(*columns), "_set").alias("row")).select("row.*")
    return base.join(latest, "id", "left_anti").unionByName(latest)


def attempt_path(spark: SparkSession, root: str, version: str) -> str:
    vpath = version_path(root, version)
    return f"{vpath}/{once.attempt_of(once.committed_marker(spark, vpath, COMPLETE))}"


def read_version(spark: SparkSession, root: str, version: str) -> Catalog:
    """The four tables as of ``version``, whether it was written in full or as changes."""
    sets = _sets(spark, root, version)
    return Catalog(*[_merged(spark, root.rstrip("/"), sets, t) for t in TABLES])


def read_catalog(spark: SparkSession, root: str) -> Catalog | None:
    """The latest complete version under ``root``, or None when there is none yet."""
    versions = list_versions(spark, root)
    if not versions:
        return None
    return read_version(spark, root, versions[-1])
