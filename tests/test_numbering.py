"""Dense ids and ranks do not depend on partitioning; components match a brute-force union-find."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sapor.operators.clusters import connected_components
from sapor.operators.numbering import number_rows, rank_rows


@settings(max_examples=5, deadline=None)
@given(st.sets(st.text(alphabet="abcxyz", min_size=1, max_size=4), min_size=1, max_size=40), st.integers(1, 7))
def test_number_rows_is_dense_and_layout_free(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "identifier string").repartition(parts)
    got = {r["identifier"]: r["rn"] for r in number_rows(df, ["identifier"], start=100, partitions=parts).collect()}
    expected = {k: 100 + i for i, k in enumerate(sorted(keys))}
    assert got == expected


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, None])), min_size=1, max_size=60), st.integers(1, 6))
def test_rank_rows_matches_windows(spark, data, parts):
    df = spark.createDataFrame([(k, j, i) for i, (k, j) in enumerate(data)], "k string, j int, o int")
    got = rank_rows(df, ["k", "j"], ["o"], partitions=parts)
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("k", "j").orderBy("o")).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_one_hot_group_spans_partitions(spark):
    df = spark.range(0, 5000).select(F.lit("hot").alias("k"), F.col("id").alias("o"), (F.col("id") + 2**53).alias("big"))
    got = rank_rows(df, ["k"], ["o"], partitions=8)
    assert got.where((F.col("rank") == F.col("o") + 1) & (F.col("big") == F.col("o") + 2**53)).count() == 5000


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    out = {}
    for v in parent:
        out[v] = find(v)
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 30)), min_size=1, max_size=40))
def test_connected_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(df).collect()}
    expected = _components(edges)
    assert got == {v: min(k for k, c in expected.items() if c == expected[v]) for v in expected}
