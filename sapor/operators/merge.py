"""Merging staged rows into a master table and its crosswalk.

One generic merge serves both entities. It reads the master and crosswalk as
they were before the merge (a snapshot), computes a single decision table with
one outcome and master id per staged row, and derives from it the updated
master, the new master rows and the added crosswalk links:

* ``updated``: the identifier already has a link from this data supplier; the
  linked master rows take the staged values (nulls included).
* ``linked``: no link, but a master row has the same natural key; the
  identifier is linked to the smallest such id and the master row is unchanged.
* ``inserted``: neither; a new master row gets a fresh id above all existing
  ones, and the identifier is linked to it.
* ``invalid``: unlinked with a null natural-key part, which can never match.
* ``duplicate`` (ranked entities): a later row of the same natural key; it is
  neither inserted nor linked.
* ``conflict`` (optional unique keys): an insert that would break a unique key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sapor.operators.numbering import max_id, number_rows, rank_rows
from sapor.session import work_root

UPDATED = "updated"
LINKED = "linked"
INSERTED = "inserted"
INVALID = "invalid"
DUPLICATE = "duplicate"
CONFLICT = "conflict"
ORPHAN = "orphan"


@dataclass(frozen=True)
class EntitySpec:
    """What differs between vendors and flavors."""

    name: str
    master_columns: tuple[str, ...]  # id first
    natural_key: tuple[str, ...]
    update_columns: tuple[str, ...]  # overwritten on identifier matches
    insert_columns: tuple[str, ...]  # carried onto new rows (besides id)
    xwalk_id: str  # master-id column of the crosswalk
    ranked: bool  # rank within the natural key; only rank 1 may insert or link
    unique_keys: tuple[tuple[str, ...], ...] = field(default=())


VENDOR_SPEC = EntitySpec(
    name="vendor",
    master_columns=("id", "name", "slug", "code"),
    natural_key=("name", "code"),
    update_columns=("name", "slug", "code"),
    insert_columns=("name", "slug", "code"),
    xwalk_id="vendor_id",
    ranked=False,
)

FLAVOR_SPEC = EntitySpec(
    name="flavor",
    master_columns=("id", "vendor_id", "name", "slug", "density"),
    natural_key=("vendor_id", "name"),
    update_columns=("name", "slug", "density"),
    insert_columns=("vendor_id", "name", "slug", "density"),
    xwalk_id="flavor_id",
    ranked=True,
)


# Reference SQL (DuckDB) for the supplier-2 crosswalk scope.
SCOPE_CROSSWALK_SQL = """
SELECT 'vendor' AS entity, vendor_id AS master_id, identifier FROM vendor_identifier WHERE data_supplier_id = 2
UNION ALL
SELECT 'flavor' AS entity, flavor_id AS master_id, identifier FROM flavor_identifier WHERE data_supplier_id = 2
"""


def scope_crosswalk(xwalk: DataFrame, id_col: str, supplier_id: int) -> DataFrame:
    """The crosswalk rows of one data supplier, as ``(master_id, identifier)``; repeats kept."""
    return xwalk.where(F.col("data_supplier_id") == supplier_id).select(
        F.col(id_col).alias("master_id"), "identifier"
    )


def match_by_identifier(staged: DataFrame, scoped: DataFrame) -> DataFrame:
    """Distinct ``(identifier, master_id)`` pairs linking staged rows to master rows."""
    return staged.select("identifier").join(scoped, "identifier").distinct()


def smallest_link(scoped: DataFrame) -> DataFrame:
    """Per identifier, the smallest linked master id (a partial aggregate, so repeats cost nothing)."""
    return scoped.groupBy("identifier").agg(F.min("master_id").alias("link_id"))


def natural_key_index(master: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per non-null natural key of the master: the smallest id and the number of rows holding it."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return master.where(cond).groupBy(*keys).agg(F.min("id").alias("nat_id"), F.count("*").alias("matches"))


def rank_duplicates(rows: DataFrame, keys: tuple[str, ...], order_by: str = "identifier") -> DataFrame:
    """``rank`` = 1, 2, ... within each natural key (nulls form one group), by ``order_by``.

    One very large key group (say, a vendor's rows without a name) is spread over many tasks.
    """
    return rank_rows(rows, list(keys), [order_by])


def _key_null(keys: tuple[str, ...]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def skip_conflicts(candidates: DataFrame, master: DataFrame, unique_key: tuple[str, ...], order_by: str = "identifier") -> DataFrame:
    """Insert candidates that would break ``unique_key``: the master already has the key, or a smaller candidate does.

    A null key part never conflicts. Returns the conflicting candidates.
    """
    cand = candidates.where(~_key_null(unique_key))
    held = master.where(~_key_null(unique_key)).select(*unique_key).distinct()
    in_master = cand.join(held, list(unique_key), "left_semi")
    first = cand.groupBy(*unique_key).agg(F.min(order_by).alias("_first"))
    later = cand.join(first, list(unique_key)).where(F.col(order_by) > F.col("_first")).drop("_first")
    return in_master.unionByName(later).dropDuplicates(["page_path", "position"] if "page_path" in cand.columns else [order_by])


@dataclass
class MergeResult:
    decisions: DataFrame  # staged rows with outcome and master_id
    master: DataFrame  # the master after the merge
    crosswalk: DataFrame  # the crosswalk after the merge
    updated_master: DataFrame  # prior master rows with staged values applied, plus ``changed``
    new_rows: DataFrame  # inserted master rows, with the smallest identifier of their group
    changed_rows: DataFrame  # master rows that the merge inserted or changed, as they are afterwards, with ``change``
    links: DataFrame  # crosswalk rows that the merge added


def _decide(
    spec: EntitySpec,
    staged: DataFrame,
    master: DataFrame,
    update_links: DataFrame,
    unique_keys: tuple[tuple[str, ...], ...],
) -> DataFrame:
    """Each staged row with its ``outcome`` and ``master_id``."""
    keys = spec.natural_key
    rows = staged.join(smallest_link(update_links), "identifier", "left")
    if spec.ranked and "rank" not in rows.columns:
        rows = rank_duplicates(rows, keys)
    rows = rows.join(natural_key_index(master, keys).drop("matches"), list(keys), "left")

    outcome = F.when(F.col("link_id").isNotNull(), F.lit(UPDATED))
    if spec.ranked:
        outcome = outcome.when(F.col("rank") > 1, F.lit(DUPLICATE))
    outcome = (
        outcome.when(_key_null(keys), F.lit(INVALID))
        .when(F.col("nat_id").isNotNull(), F.lit(LINKED))
        .otherwise(F.lit(INSERTED))
    )
    rows = rows.withColumn("outcome", outcome)

    for uk in unique_keys:
        clash = skip_conflicts(rows.where(F.col("outcome") == INSERTED), master, uk).select(
            "identifier", F.lit(True).alias("_clash")
        )
        rows = (
            rows.join(clash, "identifier", "left")
            .withColumn("outcome", F.when(F.col("_clash"), F.lit(CONFLICT)).otherwise(F.col("outcome")))
            .drop("_clash")
        )

    # The numbering below reads these rows again and again; without this, each time would match them with the whole master.
    rows = rows.checkpoint(eager=True)
    # One new id per natural key among inserted rows, numbered in order of their smallest identifier.
    groups = rows.where(F.col("outcome") == INSERTED).groupBy(*keys).agg(F.min("identifier").alias("first_identifier"))
    groups = number_rows(groups, ["first_identifier"], start=max_id(master) + 1, name="new_id")
    decided = rows.join(
        groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "new_id"),
        [F.col(k) == F.col(f"_g_{k}") for k in keys] + [F.col("outcome") == INSERTED],
        "left",
    ).drop(*[f"_g_{k}" for k in keys])
    master_id = (
        F.when(F.col("outcome") == UPDATED, F.col("link_id"))
        .when(F.col("outcome") == LINKED, F.col("nat_id"))
        .when(F.col("outcome") == INSERTED, F.col("new_id"))
    )
    return decided.withColumn("master_id", master_id.cast("bigint")).drop("link_id", "nat_id", "new_id")


def merge(
    spec: EntitySpec,
    staged: DataFrame,
    master: DataFrame,
    crosswalk: DataFrame,
    supplier_id: int,
    scope_updates: bool = True,
    unique_keys: tuple[tuple[str, ...], ...] | None = None,
) -> MergeResult:
    """Merges ``staged`` rows (one per identifier) into ``master`` and ``crosswalk`` as of before the merge.

    The decisions are checkpointed, and every output is built from them, so the matching runs once.
    Rows that :func:`rank_duplicates` has ranked already aren't ranked again.
    """
    work_root(master.sparkSession)
    if scope_updates:
        update_links = scope_crosswalk(crosswalk, spec.xwalk_id, supplier_id)
    else:
        update_links = crosswalk.select(F.col(spec.xwalk_id).alias("master_id"), "identifier")
    unique_keys = spec.unique_keys if unique_keys is None else unique_keys
    decisions = _decide(spec, staged, master, update_links, unique_keys).checkpoint(eager=True)

    new_rows = (
        decisions.where(F.col("outcome") == INSERTED)
        .groupBy(F.col("master_id").alias("id"))
        .agg(F.min(F.struct("identifier", *spec.insert_columns)).alias("first"))
        .select("id", *[F.col(f"first.{c}").alias(c) for c in spec.insert_columns], F.col("first.identifier").alias("first_identifier"))
    )

    # Updates: every master row linked to an updated identifier takes the values of its smallest such identifier.
    upd = decisions.where(F.col("outcome") == UPDATED).select("identifier", *spec.update_columns)
    winners = (
        update_links.join(upd, "identifier")
        .groupBy("master_id")
        .agg(F.min(F.struct("identifier", *spec.update_columns)).alias("w"))
    )
    m = master.alias("m")
    joined = m.join(winners, F.col("m.id") == F.col("master_id"), "left")
    cols = []
    changed = F.lit(False)
    for c in spec.master_columns:
        if c in spec.update_columns:
            new = F.when(F.col("w").isNotNull(), F.col(f"w.{c}")).otherwise(F.col(f"m.{c}"))
            changed = changed | ~F.col(f"m.{c}").eqNullSafe(new)
            cols.append(new.alias(c))
        else:
            cols.append(F.col(f"m.{c}").alias(c))
    updated_master = joined.select(*cols, changed.alias("changed"))

    master_after = updated_master.drop("changed").unionByName(new_rows.select(*spec.master_columns))
    links = decisions.where(F.col("outcome").isin(LINKED, INSERTED)).select(
        F.col("master_id").alias(spec.xwalk_id), F.lit(supplier_id).cast("int").alias("data_supplier_id"), "identifier"
    )
    crosswalk_after = crosswalk.select(spec.xwalk_id, "data_supplier_id", "identifier").unionByName(links)
    changed_rows = (
        updated_master.where("changed").drop("changed").withColumn("change", F.lit(UPDATED))
        .unionByName(new_rows.select(*spec.master_columns, F.lit(INSERTED).alias("change")))
    )
    return MergeResult(decisions, master_after, crosswalk_after, updated_master, new_rows, changed_rows, links)


def resolve_foreign_key(staged_flavors: DataFrame, vendor_xwalk_after: DataFrame, supplier_id: int) -> DataFrame:
    """Adds ``vendor_id``: the smallest vendor linked to the flavor's vendor identifier in the merged vendor crosswalk.

    Null when the vendor has no link (it was invalid, or never staged).
    """
    links = (
        vendor_xwalk_after.where(F.col("data_supplier_id") == supplier_id)
        .groupBy("identifier")
        .agg(F.min("vendor_id").alias("vendor_id"))
        .withColumnRenamed("identifier", "vendor_identifier")
    )
    return staged_flavors.join(links, "vendor_identifier", "left")


def exclude_linked(resolved: DataFrame, flavor_xwalk: DataFrame, supplier_id: int) -> DataFrame:
    """Resolved flavors whose identifier has no link from the supplier yet: those that may gain one."""
    linked = flavor_xwalk.where(F.col("data_supplier_id") == supplier_id).select("identifier")
    return resolved.join(linked, "identifier", "left_anti")
