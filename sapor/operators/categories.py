"""Filling blank flavor categories from the labeled rows, by the most telling word of the name.

A product's category follows from its ingredient word (``waffle``, ``cherry``,
``spearmint``), while most other words (``rich``, ``no``, ``iii``) say little.
The model keeps, for every name-key word and label, a smoothed
P(label | word) = (count(word, label) + a * P(label)) / (count(word) + a),
and a target takes the label of its single most confident (word, label) pair.
Words never seen in training are ignored; a target with no known word gets the
most frequent label. Features are only the name's words and its vendor folder.

Training is two grouped counts; prediction is an equi-join of target words with
the per-word label table and a ``max_by`` per target line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.operators.sheets import name_key

SMOOTHING = 1.0


def features(rows: DataFrame) -> DataFrame:
    """``(path, line_no, word)``: distinct name-key words plus a folder feature."""
    words = rows.select(
        "path",
        "line_no",
        F.explode(F.array_union(F.split(name_key("name"), " "), F.array(F.concat(F.lit("folder="), F.col("folder"))))).alias("word"),
    )
    return words.where(F.col("word") != "").distinct()


@dataclass
class CategoryModel:
    word_labels: DataFrame  # word, label, p (smoothed P(label | word))
    fallback: str | None


def train(labeled: DataFrame, smoothing: float = SMOOTHING) -> CategoryModel:
    """``labeled`` has path, line_no, folder, name, label."""
    n_docs = max(1, labeled.count())
    priors = labeled.groupBy("label").agg((F.count("*") / F.lit(n_docs)).alias("prior"))
    feats = features(labeled).join(labeled.select("path", "line_no", "label"), ["path", "line_no"])
    pair = feats.groupBy("word", "label").agg(F.count("*").alias("n"))
    word = feats.groupBy("word").agg(F.count("*").alias("n_word"))
    table = pair.join(word, "word").join(priors, "label").select(
        "word", "label", ((F.col("n") + F.lit(smoothing) * F.col("prior")) / (F.col("n_word") + F.lit(smoothing))).alias("p")
    )
    top = priors.orderBy(F.col("prior").desc(), F.col("label").asc()).first()
    return CategoryModel(table, top["label"] if top else None)


def predict(model: CategoryModel, targets: DataFrame) -> DataFrame:
    """``targets`` has path, line_no, folder, name; adds ``category``."""
    scored = features(targets).join(model.word_labels, "word")
    best = scored.groupBy("path", "line_no").agg(
        F.max_by("label", F.struct("p", F.col("label"))).alias("category")
    )
    return targets.join(best, ["path", "line_no"], "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit(model.fallback))
    )


def holdout_bucket(path: str = "path", line_no: str = "line_no", buckets: int = 5):
    """A fixed one-in-five bucket of lines by hash of (path, line_no)."""
    return F.pmod(F.xxhash64(path, line_no), F.lit(buckets)) == 0
