"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of their projections
on a random direction. Vectors near a split go to both sides, so that two close
ones are seldom parted, and other trees split elsewhere. How near follows from
the least cosine too, so a group of near copies stays whole however large it is.
Vectors are compared with those in the same leaf, by exact cosine.

The trees are fitted on a sample of bounded size and index every vector. A leaf
of any size is compared in blocks. A pair that shares several leaves counts in
the first of them, so links are counted without listing pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sapor.llm.blocks import forest, pair_blocks
from sapor.operators.clusters import connected_components

COSINE = 0.9
TREES = 4
#: Vectors that a leaf is to hold, about.
LEAF_ROWS = 500
#: Vectors that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Distance from a split, in standard deviations of the projections, within which a vector goes to both sides.
OVERLAP = 0.1
#: The least such distance, in standard deviations of what a link at the least cosine spans along a random direction.
LINK_OVERLAP = 0.5
SEED = 7


@dataclass
class Node:
    """A split, or a leaf if it has no direction."""

    number: int
    direction: np.ndarray | None = None
    at: float = 0.0
    margin: float = 0.0
    sides: tuple["Node", "Node"] | None = None


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(axis=1, keepdims=True)


def grow(sample: np.ndarray, rows: float, cosine: float, leaf_rows: int = LEAF_ROWS, trees: int = TREES, seed: int = SEED) -> list[Node]:
    """Trees for ``rows`` vectors like those in the sample, of which pairs of at least ``cosine`` are sought.

    Leaves are numbered through all trees.
    """
    random, leaves = np.random.default_rng(seed), iter(range(1 << 60))
    least_margin = LINK_OVERLAP * np.sqrt(2 * (1 - cosine) / sample.shape[1])

    def split(part: np.ndarray, held: float) -> Node:
        if held > leaf_rows and len(part) > 1:
            direction = random.standard_normal(part.shape[1])
            direction /= np.linalg.norm(direction)
            along = part @ direction
            at, margin = float(np.median(along)), max(OVERLAP * float(along.std()), float(least_margin))
            low, high = part[along <= at + margin], part[along > at - margin]
            # Vectors that lie too close together to be told apart stay in one leaf: both sides would hold as many pairs.
            if len(low) ** 2 + len(high) ** 2 < len(part) ** 2:
                share = held / len(part)
                return Node(-1, direction, at, margin, (split(low, share * len(low)), split(high, share * len(high))))
        return Node(next(leaves))

    return [split(sample, rows) for _ in range(trees)]


def leaves_of(roots: list[Node], vectors: np.ndarray) -> list[list[int]]:
    """The numbers of all leaves that each unit vector belongs to, ascending."""
    found: list[list[int]] = [[] for _ in vectors]

    def walk(node: Node, rows: np.ndarray) -> None:
        if node.direction is None:
            for r in rows.tolist():
                found[r].append(node.number)
            return
        along = vectors[rows] @ node.direction
        walk(node.sides[0], rows[along <= node.at + node.margin])
        walk(node.sides[1], rows[along > node.at - node.margin])

    for root in roots:
        walk(root, np.arange(len(vectors)))
    return found


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, and every component finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(key, links, copies, root) for vectors of (key, embedding, copies) linked with others.

    ``copies`` is how often a vector occurs; ``links`` sums it over linked vectors.
    ``root`` connects a vector to another of its component; a key has several rows.
    """
    total = vectors.agg(F.count("*").alias("n")).first()["n"]
    sample = vectors.orderBy(F.xxhash64("key")).limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    if not total:
        return vectors.select("key", F.lit(0).cast("long").alias("links"), F.col("key").alias("root"))
    sizes = sample.map(len)
    if sizes.nunique() > 1:
        raise ValueError("embeddings must have the same number of components")
    roots = grow(unit(np.stack(sample.to_list())), total, cosine)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaves=leaves_of(roots, unit(np.stack(batch["embedding"].to_list()))))

    placed = vectors.mapInPandas(place, f"{', '.join(f'{n} {t}' for n, t in vectors.dtypes)}, leaves array<int>").checkpoint()
    members = placed.withColumn("leaf", F.explode("leaves"))
    blocks = pair_blocks(members, ["leaf"], F.xxhash64("key"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own, leaf = unit(np.stack(rows["embedding"].to_list())), rows["leaf"].iloc[0]
        block, low = rows["_block"].to_numpy(), rows["_low"].iloc[0]
        left, right = np.flatnonzero(block == low), block == rows["_high"].iloc[0]
        copies = rows["copies"].to_numpy()
        # Leaves before this one: a pair that shares any of them has been counted there.
        earlier = [[x for x in leaves if x < leaf] for leaves in rows["leaves"]]
        if set(earlier[0]).intersection(*earlier[1:]):
            return pd.DataFrame({"key": [], "links": [], "root": []}, dtype="int64")
        width = max(map(len, earlier))
        before = np.array([e + [-1 - i] * (width - len(e)) for i, e in enumerate(earlier)]).reshape(len(rows), width)
        links = np.zeros(len(rows), np.int64)

        def linked(part: slice) -> np.ndarray:
            close = own[left[part]] @ own.T >= cosine
            close &= right
            i, j = np.nonzero(close)
            other = left[part][i] != j
            close[i[~other], j[~other]] = False
            i, j = left[part][i[other]], j[other]
            new = np.ones(len(i), bool)
            for k in range(width):
                new &= ~(before[j] == before[i, k, None]).any(axis=1)
            np.add.at(links, i[new], copies[j[new]])
            if low != rows["_high"].iloc[0]:
                np.add.at(links, j[new], copies[i[new]])
            return close

        root = forest(len(rows), linked, left)
        keys = rows["key"].to_numpy()
        found = (links > 0) | (root != np.arange(len(rows)))
        return pd.DataFrame({"key": keys[found], "links": links[found], "root": keys[root[found]]})

    return blocks.groupBy("leaf", "_low", "_high").applyInPandas(compare, "key long, links long, root long")


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Equal vectors are compared once and count with all their copies. Vectors without a
    direction (null, all zero, or with a component that is null or not finite) link
    with nothing. Rows without an id get no links either.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("key", F.when(F.col("vec_id").isNotNull() & usable(F.col("embedding")), F.struct(F.xxhash64("embedding"), F.hash("embedding"))))
    rows = rows.checkpoint()
    same = rows.where("key is not null").groupBy("key").agg(F.min_by("embedding", "vec_id").alias("embedding"), F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    same = same.checkpoint()
    found = link_vectors(same.select(F.col("first").alias("key"), "embedding", "copies"), cosine).checkpoint()
    links = found.groupBy(F.col("key").alias("first")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("key <> root").select(F.col("key").alias("src"), F.col("root").alias("dst")))
    each = same.select("key", "first", "copies").join(links, "first", "left").join(components.withColumnRenamed("id", "first"), "first", "left")
    out = rows.select("vec_id", "key").join(each, "key", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component", "first", "vec_id").alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
