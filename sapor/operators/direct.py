"""Direct insert of source records into a master table, keeping their source ids.

Each record is tried on its own: a record whose id is missing, already taken by
the master, or taken by an earlier record in feed order is rejected with a
reason, and the other records still go in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
REJECTED = "rejected"


@dataclass
class AppendResult:
    statuses: DataFrame  # page_path, position, id, status, reason
    master: DataFrame  # the master with the inserted rows appended


def append_with_rejects(master: DataFrame, records: DataFrame) -> AppendResult:
    """Maps each vendor record to ``(id, code = abbreviation, name, slug null)`` and appends the acceptable ones.

    Earlier-record detection is a per-id ``min`` over ``(page_path, position)``
    (a partial aggregate) joined back, rather than a window over each id.
    """
    existing = master.select("id").distinct().withColumn("_existing", F.lit(True))
    first = records.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct("page_path", "position")).alias("_first"))
    rows = records.join(existing, "id", "left").join(first, "id", "left")
    is_first = (F.col("_first.page_path") == F.col("page_path")) & (F.col("_first.position") == F.col("position"))
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("_existing").isNotNull(), F.lit("existing_id"))
        .when(~is_first, F.lit("repeated_id"))
    )
    decided = rows.select(
        "page_path",
        "position",
        F.col("id").cast("bigint").alias("id"),
        F.when(reason.isNull(), F.lit(INSERTED)).otherwise(F.lit(REJECTED)).alias("status"),
        reason.alias("reason"),
        "name",
        "abbreviation",
    )
    added = decided.where(F.col("status") == INSERTED).select(
        "id", "name", F.lit(None).cast("string").alias("slug"), F.col("abbreviation").alias("code")
    )
    new_master = master.select("id", "name", "slug", "code").unionByName(added)
    return AppendResult(decided.select("page_path", "position", "id", "status", "reason"), new_master)
