"""Dense, stable numbering of rows without a single-partition window.

An unpartitioned ``row_number`` moves every row into one task. Instead rows are
range-partitioned on the ordering key and sorted within partitions; each row's
number is its partition's offset (a running sum over per-partition counts, a
table with one row per partition) plus its index inside the partition. The
result depends only on the ordering key, never on how the input was laid out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_part"
_MID = "_mono"


def number_rows(df: DataFrame, order_by: list[str | Column], start: int | Column = 1, name: str = "rn", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = start, start+1, ... in ``order_by`` order (which must be a total order on the rows).

    The tagged rows are checkpointed to the session's checkpoint folder so both
    the counts and the rows read one fixed layout, and a lost executor cannot
    make them disagree.
    """
    from sapor.session import work_root

    work_root(df.sparkSession)
    # Without an explicit count, adaptive execution may coalesce the range partitions (they stay in order).
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    ranged = ranged.sortWithinPartitions(*order_by)
    tagged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy(_PID).agg(F.count("*").alias("_n"))
    # One row per partition, so this window and the broadcast are bounded by the partition count.
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.lit(start).cast("bigint") + F.col("_off") + local)
        .drop(_PID, _MID, "_off")
    )


def rank_rows(df: DataFrame, keys: list[str], order_by: list[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1, 2, ... within each group of equal ``keys`` (nulls form one group), in ``order_by`` order.

    A window would gather each group in one task. Here all rows are numbered in
    order of keys, and each group's smallest number is subtracted.
    """
    numbered = number_rows(df, [*keys, *order_by], name="_row", partitions=partitions)
    first = numbered.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.min("_row").alias("_first"))
    return (
        numbered.join(first, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
        .withColumn(name, F.col("_row") - F.col("_first") + 1)
        .drop("_row", "_first", *[f"_k_{k}" for k in keys])
    )


def max_id(df: DataFrame, col: str = "id") -> Column:
    """Largest value of ``col`` (0 for an empty table): a scalar subquery, found while the query that holds it runs."""
    return F.coalesce(df.agg(F.max(col)).scalar(), F.lit(0))
