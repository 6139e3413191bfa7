"""Quality rules whose cutoffs are certified on labelled documents.

Every document is measured over its whole text. Fixed rules reject very short
and very repetitive documents. Beyond them, a list of settings, each a set of
cutoffs, is tried on the labelled documents of each stratum (here: language).
A setting is certified where an exact binomial test shows that it rejects no
more than ``risk`` of the good documents, with the tests' number accounted for
(Bonferroni). Of the certified settings a stratum uses the one that rejects
most of the bad documents, and the mildest of equals. A stratum with too few
labels to certify anything keeps all that the fixed rules let pass.

Everything here is built from DataFrame expressions.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouted")


@dataclass(frozen=True)
class Setting:
    """What a document may have for each of its words: symbols, repeated words, repeated lines, capitals."""

    symbols: float
    repeats: float
    lines: float
    shouted: float


#: From mild to strict.
SETTINGS = (
    Setting(1.0, 0.45, 0.10, 4.0),
    Setting(0.5, 0.40, 0.08, 3.0),
    Setting(0.3, 0.30, 0.05, 2.0),
    Setting(0.2, 0.25, 0.03, 1.5),
    Setting(0.1, 0.20, 0.02, 1.0),
)
#: Share of a stratum's good documents that may be rejected, and the chance that any certificate is wrong.
RISK = 0.03
ERROR = 0.05


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it.

    The optimizer may copy a column's expression into every place that reads it,
    also into lambdas, which would compute it for each element.
    """
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur more than once.

    A window's place and part of its hash share one number, so that sorting the
    numbers brings equal windows together. Only those with an equal neighbour are
    then compared by their words.
    """
    bits = 30  # more words than a string can hold
    windows = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    packed = F.transform(windows, lambda w, i: F.shiftleft(F.xxhash64(w, words[i + 1], words[i + 2]), bits).bitwiseOR(i.cast("long")))

    def alike(ordered: Column, key: Callable[[Column], Column]) -> Column:
        near = lambda one, i: F.coalesce(key(F.get(ordered, i)) == key(one), F.lit(False))
        return F.filter(ordered, lambda one, i: near(one, i - 1) | near(one, i + 1))

    def covered(candidates: Column) -> Column:
        at = lambda x: x.bitwiseAND(F.lit((1 << bits) - 1)).cast("int")
        read = F.transform(candidates, lambda x: let(at(x), lambda i: F.struct(F.struct(words[i].alias("a"), words[i + 1].alias("b"), words[i + 2].alias("c")).alias("of"), i.alias("at"))))
        repeated = let(F.sort_array(read), lambda ordered: alike(ordered, lambda x: x["of"]))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["at"])),
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n")),
            lambda seen: seen["n"],
        )

    candidates = let(F.sort_array(packed), lambda ordered: alike(ordered, lambda x: F.shiftright(x, bits)))
    return let(candidates, lambda c: F.when(F.size(c) == 0, 0).otherwise(covered(c)))


def add_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the columns of ``MEASURES``, all long; columns of these names are replaced.

    A word is a run without white space. ``word_chars`` counts characters in words,
    ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words``
    words in 3-word windows that occur twice or more, ``n_shouted`` capitals that
    follow a capital. A null text has no words.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    by_word = let(
        F.array_remove(F.split(t, SPACE), ""),
        lambda w: F.struct(F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")),
    )
    found = {
        "n_words": F.col("_words.n_words"),
        "word_chars": F.col("_words.word_chars"),
        "n_symbols": F.char_length(t) - F.char_length(F.translate(t, SYMBOLS, "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": F.col("_words.n_repeat_words"),
        "n_shouted": F.regexp_count(t, F.lit(r"(?<=\p{Lu})\p{Lu}")),
    }
    return docs.withColumn("_words", by_word).withColumns({k: v.cast("long") for k, v in found.items()}).drop("_words")


def base_failed() -> Column:
    """The fixed rules: under 50 words, or over half of all words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def exceeds(setting: Setting) -> Column:
    """Whether a measured document breaks any of the setting's cutoffs."""
    measured = ("n_symbols", "n_repeat_words", "n_dup_lines", "n_shouted")
    return reduce(Column.__or__, (F.col(m) > c * F.col("n_words") for m, c in zip(measured, astuple(setting), strict=True)))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The exact chance of ``k`` or fewer successes in ``n`` trials of probability ``p``.

    Terms are built up as logarithms, each from the one before.
    """
    first = n * F.log1p(F.lit(-p))
    step = lambda i: F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k.cast("long")),
        F.struct(F.lit(0.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda at, i: F.transform(
            F.array(F.when(i == 0, first).otherwise(at["term"] + step(i))), lambda term: F.struct(term.alias("term"), (at["sum"] + F.exp(term)).alias("sum"))
        )[0],
        lambda at: at["sum"],
    )
    return F.least(total, F.lit(1.0))


def certify(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The number of the setting that each stratum uses: (stratum, setting), strata without one left out.

    ``labels`` holds doc_id and quality (1: good, 0: bad). Null ids and labels are
    ignored; of several labels of one document the lowest counts.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_good"))
    judged = measured.select("doc_id", F.col(stratum).alias("stratum"), *MEASURES).join(known, "doc_id")
    good, bad = ~base_failed() & (F.col("_good") > 0), ~base_failed() & (F.col("_good") <= 0)
    counts = [F.count_if(good).alias("good")]
    for k, s in enumerate(SETTINGS):
        counts += [F.count_if(exceeds(s) & good).alias(f"lost{k}"), F.count_if(exceeds(s) & bad).alias(f"caught{k}")]
    tried = judged.groupBy("stratum").agg(*counts)
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("setting"), F.col(f"lost{k}").alias("lost"), F.col(f"caught{k}").alias("caught")) for k in range(len(SETTINGS)))))
    tests = tried.crossJoin(tried.agg((F.count("*") * len(SETTINGS)).alias("tests")))  # a single row
    tests = tests.select("stratum", "good", "tests", each.alias("s")).select("stratum", "good", "tests", "s.*")
    chance = F.when(F.col("lost") > risk * F.col("good"), 1.0).otherwise(binomial_tail(F.col("lost"), F.col("good"), risk))
    best = Window.partitionBy("stratum").orderBy(F.desc("caught"), "setting")
    sure = tests.where((F.col("caught") > 0) & (chance <= error / F.col("tests")))
    return sure.withColumn("_nth", F.row_number().over(best)).where("_nth = 1").select("stratum", "setting")


def judge(measured: DataFrame, chosen: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured documents."""
    chosen = chosen.select(F.col("stratum").alias("_stratum"), F.col("setting").alias("_setting"))
    rejects = F.coalesce(*(F.when(F.col("_setting") == k, exceeds(s)) for k, s in enumerate(SETTINGS)), F.lit(False))
    found = measured.join(F.broadcast(chosen), F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return found.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejects).drop("_stratum", "_setting")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures and the verdict for every document of (doc_id, text, lang)."""
    measured = add_measures(docs.select("doc_id", "text", "lang")).drop("text").checkpoint()
    return judge(measured, certify(measured, labels)).select("doc_id", *MEASURES[:5], "base_failed", "kept", "n_shouted", "lang")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    known = docs.select("doc_id", "text", "lang").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    measured = add_measures(docs.select(F.struct("*").alias("_doc"), "text", "lang"))
    return judge(measured, certify(add_measures(known), labels)).where("kept").select("_doc.*")
