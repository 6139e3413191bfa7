"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits. Two of them that
differ in at most 3 bits agree in at least 5 of their 8 bytes, place by place.
An inverted index over bytes and their places finds such pairs: wherever 5
bytes agree, 3 of them lie in the same half, so a posting for 3 bytes of a half
is shared by every such pair. Within a posting the equal bytes of each pair are
counted, pairs below the guaranteed count are dropped, and the bits of the rest
are compared.

Equal fingerprints are one entry of the index, and a posting of any size is
compared in blocks of which each yields a spanning forest, never all pairs.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sapor.llm.blocks import forest, pair_blocks
from sapor.operators.clusters import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: The hash of a shingle is XXH64 with this seed.
SEED = 42
#: Shingles that are hashed at a time.
PIECE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the whole text as a signed 64-bit number.

    Words are runs without ASCII white space, A to Z in lower case. A text of fewer
    words than a shingle has is one shingle; one without words, or null, gives 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, PIECE):
        part = found[at : min(at + PIECE, n) + words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(min(words, len(found))))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([fingerprint(t) for t in batch], dtype="int64")


def postings(of: Column) -> Column:
    """The index entries of a fingerprint: three of the four bytes of either half, and which."""
    sets = [c for half in (range(4), range(4, 8)) for c in combinations(half, 3)]
    masks = [sum(0xFF << (8 * p) for p in places) for places in sets]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.struct(F.lit(k).alias("places"), of.bitwiseAND(F.lit(m).cast("long")).alias("bytes")) for k, m in enumerate(signed)))


def link_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (src, dst) that connect all distinct fingerprints at most ``distance`` (0 to 3) bits apart.

    ``distinct`` has one column, ``fp``. Not every pair becomes an edge, but
    every pair is connected.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the index guarantees distances of up to 3 bits")
    members = distinct.select("fp", F.explode(postings(F.col("fp"))).alias("posting")).select("fp", "posting.*")
    blocks = pair_blocks(members, ["places", "bytes"], F.xxhash64("fp"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        fps, low = rows["fp"].to_numpy(np.int64), rows["_low"].iloc[0]
        left = np.flatnonzero(rows["_block"].to_numpy() == low)

        def linked(part: slice) -> np.ndarray:
            differing = fps[left[part], None] ^ fps
            shared = (differing.view(np.uint8).reshape(*differing.shape, 8) == 0).sum(axis=2)
            close = shared >= 8 - distance
            close[close] = np.bitwise_count(differing[close].view(np.uint64)) <= distance
            return close

        root = forest(len(fps), linked, left)
        moved = root != np.arange(len(fps))
        return pd.DataFrame({"src": fps[moved], "dst": fps[root[moved]]})

    return blocks.groupBy("places", "bytes", "_low", "_high").applyInPandas(compare, "src long, dst long")


def group_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(fp, first) for distinct fingerprints of (fp, first): the smallest ``first`` that links reach; null ones don't count."""
    components = connected_components(link_fingerprints(distinct.select("fp"), distance)).select(F.col("id").alias("fp"), "component")
    grouped = distinct.join(components, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    return grouped.join(smallest, "component").select("fp", F.col("smallest").alias("first"))


def near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the row's own included.
    Rows with a null id take part; a component without any id has a null one.
    """
    marked = docs.select("doc_id", fingerprints("text").alias("fp")).checkpoint()
    found = group_fingerprints(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), distance)
    return marked.join(found, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def keep_first_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest doc_id, or any if none has an id.

    Rows are told apart by id and text, so a null or repeated id never decides for a row of another group.
    """
    # Ids come first in the order, null ones last. Rows with equal keys have equal texts, so they are in one group.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("long"), F.hash("text").alias("short"))
    marked = docs.select(key.alias("key"), fingerprints("text").alias("fp")).checkpoint()
    found = group_fingerprints(marked.groupBy("fp").agg(F.min("key").alias("first")))
    dropped = marked.join(found, "fp").where(~F.col("key").eqNullSafe(F.col("first"))).select(F.col("key").alias("_dropped")).distinct()
    kept = docs.withColumn("_key", key).join(dropped, F.col("_key").eqNullSafe(F.col("_dropped")), "left_anti")
    repeated = marked.groupBy("key").count().where("count > 1")
    return (kept if repeated.isEmpty() else kept.dropDuplicates(["_key"])).drop("_key")
