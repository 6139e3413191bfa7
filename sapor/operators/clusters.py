"""Clusters of master flavors that are probably one product: connected components over shared keys.

Two ids are joined when one crosswalk key (data supplier, identifier) links
both, or when they share a vendor and a normalized name. Each key group
contributes a star (every member to the group's smallest id), never all pairs.
Components are found by iterated min-label propagation with pointer jumping
(label of label), each round a few joins and one change count; the labels are
checkpointed every round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.functions.values import spaced_key


def star_edges(members: DataFrame, key_cols: list[str], id_col: str = "id") -> DataFrame:
    """Edges from each member of a key group to the group's smallest id."""
    hub = members.groupBy(*key_cols).agg(F.min(id_col).alias("hub"))
    return members.join(hub, key_cols).where(F.col(id_col) != F.col("hub")).select(
        F.col(id_col).alias("src"), F.col("hub").alias("dst")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex on an edge; component = smallest id in it."""
    from sapor.session import work_root

    work_root(edges.sparkSession)
    ways = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("way")
    both = edges.select(ways).select("way.*").distinct()
    both = both.checkpoint(eager=True)
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")).withColumnRenamed("src", "id")
    labels = labels.checkpoint(eager=True)
    changed = True
    while changed:
        # Propagate: each vertex takes the smallest label among itself and its neighbours.
        nbr = both.join(labels.withColumnRenamed("id", "dst"), "dst").groupBy("src").agg(F.min("label").alias("nl"))
        step = labels.join(nbr.withColumnRenamed("src", "id"), "id", "left").select(
            "id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        # Jump: take the label of the label.
        jump = step.join(step.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left").select(
            "id", F.least("label", F.coalesce("ll", "label")).alias("label")
        )
        jump = jump.checkpoint(eager=True)
        changed = jump.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jump
    return labels.withColumnRenamed("label", "component")


def master_record_clusters(master: DataFrame, flavor_xwalk: DataFrame) -> DataFrame:
    """Ids in components of two or more: cluster id (smallest id) and size."""
    links = flavor_xwalk.select(F.col("flavor_id").alias("id"), "data_supplier_id", "identifier").distinct()
    links = links.join(master.select("id"), "id", "left_semi")
    by_identifier = star_edges(links, ["data_supplier_id", "identifier"])
    named = master.where(F.col("name").isNotNull()).select("id", "vendor_id", spaced_key("name").alias("name_key"))
    by_name = star_edges(named, ["vendor_id", "name_key"])
    comps = connected_components(by_identifier.unionByName(by_name))
    sizes = comps.groupBy("component").agg(F.count("*").alias("size"))
    return comps.join(sizes, "component").where(F.col("size") >= 2).select(
        "id", F.col("component").alias("cluster_id"), "size"
    )
