"""Finding keys that are a few typing errors apart, without comparing all pairs.

Short and long keys are sought in different ways, each of which finds every pair:

* Two short keys within ``d`` errors become equal once up to ``d`` characters are deleted
  from each. Both sides are indexed by what such deletions leave.
* A long key is cut into ``d + 1`` segments, one of which must stand unchanged in the
  other key, shifted by at most ``d``. Segments of long keys are rare enough to look up.

Candidates meet in equi-joins and are then checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: From this length on, keys are cut into segments; shorter ones have few deletion variants.
LONG = 16


def _part(text: Column, start: Column, length: Column) -> Column:
    """``length`` characters of ``text`` from the 0-based ``start``."""
    return F.substr(text, start + 1, length)


def _without_one(text: Column) -> Column:
    """``text`` with each of its characters deleted in turn."""
    at = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)))
    return F.transform(at, lambda i: F.concat(_part(text, F.lit(0), i), _part(text, i + 1, F.length(text))))


def deletion_variants(text: Column, deletions: int) -> Column:
    """Everything that is left of ``text`` after up to ``deletions`` characters are deleted, itself included."""
    found = level = F.array(text)
    for _ in range(deletions):
        level = F.array_distinct(F.flatten(F.transform(level, _without_one)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def _segments(length: Column, parts: int) -> Column:
    """Number, start and size of each of ``parts`` even segments of a text of ``length``."""
    bound = lambda i: F.floor(length * i / parts).cast("int")
    return F.array(*(F.struct(F.lit(i).alias("segment"), bound(i).alias("start"), (bound(i + 1) - bound(i)).alias("size")) for i in range(parts)))


def _short_candidates(left: DataFrame, right: DataFrame, group: list[str], distance: int) -> DataFrame:
    variants = lambda keys, name: keys.select(*group, F.col("key").alias(name), F.explode(deletion_variants(F.col("key"), distance)).alias("variant"))
    found = variants(left.where(F.length("key") < LONG), "key_a")
    return found.join(variants(right.where(F.length("key") < LONG + distance), "key_b"), [*group, "variant"]).drop("variant")


def _long_candidates(left: DataFrame, right: DataFrame, group: list[str], distance: int) -> DataFrame:
    size = F.length("key")
    index = left.where(size >= LONG).select(*group, F.col("key").alias("key_a"), size.alias("length"), F.explode(_segments(size, distance + 1)).alias("s"))
    index = index.select(*group, "key_a", "length", "s.segment", _part(F.col("key_a"), F.col("s.start"), F.col("s.size")).alias("piece"))
    # The right keys look for the segments of every length that a left key may have.
    probe = right.where(size >= LONG - distance).select(*group, F.col("key").alias("key_b"), F.explode(F.sequence(F.greatest(size - distance, F.lit(LONG)), size + distance)).alias("length"))
    probe = probe.select("*", F.explode(_segments(F.col("length"), distance + 1)).alias("s"))
    probe = probe.select("*", F.explode(F.sequence(F.lit(-distance), F.lit(distance))).alias("shift")).withColumn("from", F.col("s.start") + F.col("shift"))
    probe = probe.where((F.col("from") >= 0) & (F.col("from") + F.col("s.size") <= F.length("key_b")))
    probe = probe.select(*group, "key_b", "length", "s.segment", _part(F.col("key_b"), F.col("from"), F.col("s.size")).alias("piece"))
    return index.join(probe, [*group, "length", "segment", "piece"]).select(*group, "key_a", "key_b")


def near_keys(left: DataFrame, right: DataFrame, group: list[str], distance: int = 2) -> DataFrame:
    """Every pair of a left and a right ``key`` of one ``group`` at most ``distance`` edits apart (Levenshtein, on code points).

    Both tables hold ``group`` and ``key``. One row (group, key_a, key_b, distance) for each
    pair; equal keys are a pair at distance 0. Null keys and groups pair with nothing.
    """
    found = _short_candidates(left, right, group, distance).unionByName(_long_candidates(left, right, group, distance)).distinct()
    return found.withColumn("distance", F.levenshtein("key_a", "key_b", distance).cast("int")).where("distance >= 0")
