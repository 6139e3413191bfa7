"""Toxicity scores: the model of votes on made-up voters, and held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from sapor.llm import toxicity


def test_votes_reveal_accuracies_and_ties():
    random_ = np.random.default_rng(1)
    truth = random_.random(6000) < 0.3
    rates = np.array([[0.05, 0.10, 0.02, 0.20, 0.15], [0.70, 0.60, 0.50, 0.80, 0.65]])
    votes = random_.random((6000, 5)) < rates[truth.astype(int)]
    votes = np.column_stack([votes, votes[:, 3] ^ (random_.random(6000) < 0.02)])  # one that repeats another
    found = toxicity.explain_votes(votes, np.full(6000, np.nan), np.where(votes.sum(axis=1) > 2, 0.9, 0.1))
    assert abs(found.share - 0.3) < 0.04
    assert np.abs(found.rates[:, :5] - rates).max() < 0.07
    assert found.leans_on[5] == 3 or found.leans_on[3] == 5
    assert ((found.toxic > 0.5) == truth).mean() > 0.9


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_documents(docs, labels)
    rows = scored.join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    # Some labels are wrong.
    assert len(rows) > 500 and sum(r.predicted == r.toxic for r in rows) >= 0.98 * len(rows)
    assert all(r.toxic for r in rows if r.predicted)


@pytest.fixture(scope="module")
def few(spark):
    # Texts made up for the test; "gribbl..." stands for insults that no lexicon knows.
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("aeioustrn") for _ in range(rnd.randrange(2, 9)))
    text = lambda bad: " ".join([word() for _ in range(30)] + [f"Gribbl{word()}"] * bad)
    rows = [(i, text(i % 4 == 0), "x", i % 4 == 0) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, marks string, toxic boolean").selectExpr("doc_id", "text", "marks", "int(toxic) toxic")


def test_unknown_insults_are_learned(spark, few):
    odd = spark.createDataFrame([(1000, None), (1001, ""), (None, "gribblo"), (1002, "so " * 700_000 + "gribbla"), (1002, "\x00 fine")], "doc_id long, text string")
    docs = few.unionByName(odd, allowMissingColumns=True)
    labels = few.select("doc_id", "toxic").unionByName(spark.createDataFrame([(None, 1), (3, None), (5, 0), (5, 0)], "doc_id long, toxic int"))
    rows = toxicity.score_documents(docs, labels).collect()
    got = {r.doc_id: r.predicted for r in rows if r.doc_id != 1002}
    assert len(rows) == 405 and all(0 <= r.score <= 1 for r in rows)
    assert all(got[i] == (i % 4 == 0) for i in range(400))
    assert (got[1000], got[1001], got[None]) == (0, 0, 1)
    assert sorted(r.predicted for r in rows if r.doc_id == 1002) == [0, 1]


def test_without_labels_the_lexicons_decide(spark, few):
    docs = few.limit(3).unionByName(spark.createDataFrame([(900, "What an idiot.")], "doc_id long, text string"), allowMissingColumns=True)
    got = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, few.select("doc_id", "toxic").limit(0)).collect()}
    assert got.pop(900) == 1 and not any(got.values())
    assert toxicity.score_documents(docs.limit(0), few.select("doc_id", "toxic")).count() == 0
