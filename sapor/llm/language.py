"""Language identification with rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams, most frequent first. A
document gets the same kind of list from its whole text and is compared with
each profile: every n-gram counts by how many places its two ranks lie apart,
or the greatest distance if the profile lacks it. The nearest profile wins.

N-grams are 1 to 3 letters of a lower-cased word, whose edges count as blanks.
An n-gram is a number that holds its code points, 21 bits each.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sapor.llm.worker import shared

UNDETERMINED = "und"
#: N-grams in a profile, and the most frequent ones of a document that are compared with it.
PLACES = 400
#: Labelled documents of each language that the profiles are learned from, at most.
TRAINING_ROWS = 2000
#: Characters that are counted at a time, which bounds the memory a long text takes.
PIECE = 1 << 20

Profiles = dict[str, list[int]]


def letters_only() -> np.ndarray:
    """Maps each code point to itself if it is a letter or a mark on one, else to a blank."""
    return np.fromiter((c if unicodedata.category(chr(c))[0] in "LM" else 32 for c in range(0x110000)), np.int64, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the whole text in ascending order, and how often each occurs."""
    table = shared("letters_only", letters_only)
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.array([32, 32])
    for at in range(0, len(text), PIECE):
        piece = text[at : at + PIECE].lower() + " " * (at + PIECE >= len(text))
        c = np.concatenate([before, table[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)]])
        first, middle, last = c[:-2], c[1:-1], c[2:]
        pairs = middle << 21 | last
        found = np.concatenate([last[last != 32], pairs[(middle != 32) | (last != 32)], (first << 42 | pairs)[middle != 32]])
        new, n = np.unique(found, return_counts=True)
        if len(grams):
            new, where = np.unique(np.concatenate([grams, new]), return_inverse=True)
            n = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
        grams, counts, before = new, n, c[-2:]
    return grams, counts


class Classifier:
    """Finds the profile nearest to a text."""

    def __init__(self, profiles: Profiles):
        self.languages = sorted(profiles)
        self.known = np.unique([g for p in profiles.values() for g in p]).astype(np.int64)
        self.ranks = np.full((len(self.known) + 1, len(profiles)), -1)
        for k, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.known, profiles[language]), k] = np.arange(len(profiles[language]))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language, and by what share its distance is below the runner-up's (0 to 1).

        A text without letters, or a null one, is undetermined with score 0.
        """
        grams, counts = ngram_counts(text or "")
        single = grams[: np.searchsorted(grams, 1 << 21)].tolist()
        # Marks alone, as an emoji may end in one, make no word.
        if not self.languages or not any(unicodedata.category(chr(c))[0] == "L" for c in single):
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:PLACES]]
        at = np.searchsorted(self.known, top)
        at[at == len(self.known)] = -1
        ranks = np.where((self.known[at] == top)[:, None], self.ranks[at], -1)
        places = np.arange(len(top))[:, None]
        distance = np.where(ranks < 0, PLACES, np.abs(ranks - places)).sum(axis=0)
        best = int(distance.argmin())
        others = np.delete(distance, best)
        second = others.min() if len(others) else PLACES * len(top)
        return self.languages[best], float(1 - distance[best] / second) if second else 0.0


def learn_profiles(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Profiles:
    """Profiles from rows of (doc_id, text, lang), at most ``rows`` for each language.

    Which rows count depends on a hash of their ids alone, so reruns agree. Rows
    with a null language or id teach nothing. What reaches the driver is one
    profile for each language.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang").distinct()
        .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= rows).drop("nth")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                each = [ngram_counts(t) for t in texts]
                grams, where = np.unique(np.concatenate([g for g, _ in each]), return_inverse=True)
                yield pd.DataFrame({"lang": language, "gram": grams, "n": np.bincount(where, np.concatenate([n for _, n in each]), len(grams)).astype(np.int64)})

    counts = (
        labelled.where("text is not null").select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
        .select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    ranked = counts.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: Profiles = {}
    for row in ranked.where(F.col("place") <= PLACES).orderBy("lang", "place").toLocalIterator():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def classifier(profiles: Profiles):
    """A column function from text to a struct of ``lang_pred`` and ``score``."""

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        c = Classifier(profiles)
        for batch in texts:
            yield pd.DataFrame([c.classify(t) for t in batch], columns=["lang_pred", "score"])

    return classify


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Adds ``held_out``, ``lang_pred`` and ``score`` to documents of (doc_id, text, lang).

    Profiles are learned from documents with a language that aren't held out. The
    prediction reads nothing but the whole text. Columns of these three names are replaced.
    """
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.withColumn("held_out", held_out(F.col("doc_id"))).withColumn("_found", classifier(profiles)("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with their own columns; texts without letters go."""
    profiles = learn_profiles(docs)
    found = docs.select(F.struct("*").alias("_doc"), classifier(profiles)("text").alias("_found"))
    return found.where(F.col("_found.lang_pred") != UNDETERMINED).select("_doc.*")
