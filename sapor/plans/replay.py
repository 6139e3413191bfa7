"""Loading what an import set aside only because pages were fetched more than once.

A page that is fetched again repeats its records, and a load quarantines every copy of a
repeated identifier, since it can't tell which one is right. Replaying takes the copy that
landed last and merges it into the catalog that the import left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.functions.values import staged_density
from sapor.operators import merge as M
from sapor.operators import staging as S
from sapor.operators.history import ORDER
from sapor.plans import load as L
from sapor.session import work_root
from sapor.sources.catalog import CHANGE, Catalog

REPEATED = ["repeated_identifier"]
LOADED = "loaded"
SUPERSEDED = "superseded"


@dataclass
class Replay:
    outcomes: DataFrame  # one row for each identifier: the record taken, its copies and what became of it
    quarantine: DataFrame  # every quarantined row, with ``replay``: loaded, superseded, or null where it stays set aside
    changes: Catalog  # what the replay changed in the catalog


def latest_copies(staging: S.Staging, quarantined: DataFrame) -> DataFrame:
    """The staged flavors to load, one for each identifier, with ``copies``.

    Only rows whose one fault is the repeated identifier count. The copy on the page that
    landed last is taken; ties go to the larger download, then page path, then position.
    """
    repeated = quarantined.where((F.col("entity") == S.FLAVOR) & (F.col("reasons") == F.array(*map(F.lit, REPEATED))))
    landed = staging.flavors.select("page_path", "position", "landed_at", "download_id")
    place = ["page_path", "position"]
    copies = staging.staged_flavors.join(repeated.select(place), place, "left_semi").join(landed, place)
    latest = F.max_by(F.struct(*S.STAGED_FLAVOR_COLUMNS), F.struct(*ORDER))
    return copies.groupBy("identifier").agg(latest.alias("row"), F.count("*").alias("copies")).select("row.*", "copies")


def replay_quarantine(staging: S.Staging, catalog: Catalog, supplier_id: int = L.FEED_SUPPLIER) -> Replay:
    """Merges the latest copies as one batch into ``catalog``, which is the one that the load of ``staging`` left."""
    work_root(catalog.flavor.sparkSession)
    quarantined = S.quarantine_rows(staging).checkpoint()
    taken = latest_copies(staging, quarantined).withColumn("density", staged_density("density"))
    taken = M.resolve_foreign_key(taken, catalog.vendor_identifier, supplier_id).checkpoint()
    merged, decisions = L.merge_flavors(taken, catalog, supplier_id)
    outcomes = decisions.join(taken.select("identifier", "copies"), "identifier").select(
        "identifier", "page_path", "position", "copies", "vendor_id", "outcome", "master_id"
    )

    chosen = taken.select(F.lit(S.FLAVOR).alias("entity"), "identifier", F.struct("page_path", "position").alias("_taken"))
    replay = F.when(F.col("_taken") == F.struct("page_path", "position"), LOADED).when(F.col("_taken").isNotNull() & (F.col("reasons") == F.array(*map(F.lit, REPEATED))), SUPERSEDED)
    marked = quarantined.join(chosen, ["entity", "identifier"], "left").withColumn("replay", replay).drop("_taken")
    no_vendors = catalog.vendor.limit(0).withColumn(CHANGE, F.lit(M.UPDATED))
    changes = Catalog(no_vendors, merged.changed_rows, catalog.vendor_identifier.limit(0), merged.links)
    return Replay(outcomes, marked, changes)
