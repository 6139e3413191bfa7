"""Mixing sources to target weights by weighted fair queueing.

Each source offers its documents in a shuffled order, up to three times over. A
document's virtual finish time is the number of words its source has offered up
to its end, divided by the source's target. All offers are put in order of that
time, and the mix takes them until the total budget is used up, so at any moment
the sources have been served in proportion to their targets.

Running totals are taken within slices of the order, each after the total of
the slices before it, so no source and no order has to fit in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PASSES = 3
#: Slices of a source's shuffled order, and of a unit of virtual time.
SLICES = 1024


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def running_total(rows: DataFrame, groups: list[str], slice_: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` up to each row, in the order of ``slice_``, then ``order``."""
    sums = rows.groupBy(*groups, slice_).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*groups, slice_, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy(*groups, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, [*groups, slice_]).withColumn(name, F.col("_before") + F.sum(value).over(own)).drop("_before")


def set_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, number, source_size, target) for each source.

    Sources in code point order, null last, get the weights in turn and share the sum
    of all sizes. No target exceeds ``PASSES`` times its source's size; what is over
    goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.array(*map(F.lit, weights))[(F.col("number") - 1) % len(weights)]
    each = totals.withColumn("number", place).withColumn("weight", weight).withColumn("most", PASSES * F.col("source_size"))
    # With sources in the order in which a growing level (words for each unit of weight) fills
    # them, the level is the highest that any split into filled and open sources calls for.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still_open = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    each = each.withColumn("level", (F.sum("source_size").over(everything) - filled) / still_open)
    target = F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return each.select("source", "number", "source_size", target.alias("target"))


def measure(docs: DataFrame, *others: Column | str) -> DataFrame:
    """(doc_id, source, size, key) and any ``others`` for rows of (doc_id, source, text).

    ``key`` is the place of a document in its source's shuffled order. Rows that
    repeat both id and text share a place, so the mix takes all of them or none.
    """
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text", F.lit("mix")).alias("key"), *others)


def plan_mix(sizes: DataFrame) -> DataFrame:
    """What the mix takes of each source: ``passes`` times all of it, and once more its documents up to ``last_key``.

    ``sizes`` has source, size and key. Returns (source, source_size, target,
    passes, last_key), one row for each source.
    """
    targets = set_targets(sizes).checkpoint()
    queue = (
        sizes.where("size > 0").join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .select("number", "size", "source_size", "target", "key")
        .withColumn("part", F.shiftright("key", 64 - SLICES.bit_length() + 1))
    )
    offers = running_total(queue, ["number"], "part", ["key"], "size", "offered")
    offers = offers.withColumn("pass", F.explode(F.array(*map(F.lit, range(PASSES)))))
    offers = offers.withColumn("finish", (F.col("pass") * F.col("source_size") + F.col("offered")) / F.col("target"))
    offers = offers.withColumn("moment", F.floor(F.col("finish") * SLICES)).select("number", "size", "key", "pass", "finish", "moment")
    served = running_total(offers, [], "moment", ["finish", "number", "key"], "size", "total")
    budget = targets.agg(F.sum("source_size").alias("budget"))  # a single row
    last = served.crossJoin(F.broadcast(budget)).where("total <= budget").groupBy("number").agg(F.max(F.struct("pass", "key")).alias("last"))
    return targets.join(last, "number", "left").select(
        "source", "source_size", "target", F.coalesce("last.pass", F.lit(0)).alias("passes"), F.col("last.key").alias("last_key")
    )


def copies() -> Column:
    """How often the mix takes a measured document that is joined with its source's row of ``plan_mix``."""
    again = F.coalesce((F.col("key") <= F.col("last_key")).cast("int"), F.lit(0))
    return F.when(F.col("size") > 0, F.col("passes") + again).otherwise(0)


def mix_report(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document; ``taken`` counts words, repeats included."""
    sizes = measure(docs).checkpoint()
    plan = plan_mix(sizes)
    found = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"]))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with their own columns."""
    plan = plan_mix(measure(docs).checkpoint()).select(F.col("source").alias("_source"), "passes", "last_key")
    counted = measure(docs, F.struct("*").alias("_doc")).join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return counted.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies()))).select("_doc.*")
