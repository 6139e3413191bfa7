"""The history of feed records: every version of each, and when it was valid.

Catalog loads overwrite earlier values. Here the records of one identifier are put
in the order in which they landed, and a new version starts wherever a value
differs from the record just before it.

An identifier that holds a large share of all records must not fall to one task.
So all records are sorted by identifier and time over many tasks, each compares
neighbours within its own part, and what lies across a boundary is settled with
the last record of the parts before it, one small row for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sapor.operators.feed_stats import RECORD_COLUMNS
from sapor.session import work_root

ORDER = ("landed_at", "download_id", "page_path", "position")

# Reference SQL (DuckDB) for the versions of each identifier without their densities, whose literals DuckDB writes anew.
FLAVOR_HISTORY_SQL = """
WITH p AS (
  SELECT page_path, download_id, timezone('UTC', landed_at) AS landed_at, body FROM feed_pages
  WHERE feed = 'flavors' AND json_valid(body) AND json_type(body) = 'ARRAY'
), e AS (
  SELECT page_path, download_id, landed_at, i AS position, json_extract(body, '$[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM p)
), r AS (
  SELECT json_extract_string(rec, '$.mix_sid') AS mix_sid, landed_at, download_id, page_path, position,
         CASE WHEN json_type(rec, '$.vendor') = 'OBJECT' THEN json_extract_string(rec, '$.vendor.mix_sid') END AS vendor_mix_sid,
         json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.slug') AS slug,
         CASE WHEN json_type(rec, '$.density') <> 'NULL' THEN CAST(json_extract(rec, '$.density') AS VARCHAR) END AS density,
         CASE WHEN json_type(rec, '$.confirmed') <> 'NULL' THEN CAST(json_extract(rec, '$.confirmed') AS VARCHAR) END AS confirmed,
         CASE WHEN json_type(rec, '$.rejected') <> 'NULL' THEN CAST(json_extract(rec, '$.rejected') AS VARCHAR) END AS rejected
  FROM e WHERE json_type(rec) = 'OBJECT'
), c AS (
  SELECT *, (vendor_mix_sid, name, slug, density, confirmed, rejected) AS v,
         lag((vendor_mix_sid, name, slug, density, confirmed, rejected)) OVER w AS before, row_number() OVER w AS n
  FROM r WHERE mix_sid IS NOT NULL WINDOW w AS (PARTITION BY mix_sid ORDER BY landed_at, download_id, page_path, position)
), s AS (
  SELECT *, sum(CASE WHEN n = 1 OR v IS DISTINCT FROM before THEN 1 ELSE 0 END) OVER (PARTITION BY mix_sid ORDER BY n) AS version FROM c
), g AS (
  SELECT mix_sid, CAST(version AS BIGINT) AS version, any_value(v) AS v, min(landed_at) AS valid_from, CAST(count(*) AS BIGINT) AS records
  FROM s GROUP BY mix_sid, version
)
SELECT mix_sid, version, v[1] AS vendor_mix_sid, v[2] AS name, v[3] AS slug, v[5] AS confirmed, v[6] AS rejected, valid_from,
       lead(valid_from) OVER (PARTITION BY mix_sid ORDER BY version) AS valid_to, records
FROM g
"""


def change_points(records: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row for each run of neighbouring records with equal ``values``: its key, values, start and number of records.

    Records of one ``key`` are taken in ``order``, which must tell all of them apart.
    Adds ``version``, counted from 1 for each key, ``started`` and ``ended``, the first
    value of ``order`` at the start of the run and of the next one (null for the last),
    and ``records``.
    """
    work_root(records.sparkSession)
    rows = records.select(key, *order, *values).repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    # Numbers ascend through all parts; each part is a task's share of the sorted records.
    rows = rows.withColumns({"_n": F.monotonically_increasing_id(), "_part": F.spark_partition_id()}).checkpoint()
    row = F.struct(F.col(key).alias("key"), *(F.col(v).alias(f"v{k}") for k, v in enumerate(values)))
    # The last record before each part: these rows are as few as the parts.
    last = rows.groupBy("_part").agg(F.max_by(row, "_n").alias("_last"))
    every = Window.orderBy("_part")
    before_part = last.select(F.lead("_part").over(every).alias("_part"), F.col("_last").alias("_before")).where("_part is not null")
    within = Window.partitionBy("_part").orderBy("_n")
    marked = rows.join(F.broadcast(before_part), "_part", "left").withColumn("_previous", F.coalesce(F.lag(row).over(within), F.col("_before")))
    starts = marked.where(~F.col("_previous").eqNullSafe(row)).select("_part", "_n", key, F.col(order[0]).alias("started"), *values)
    starts = starts.checkpoint()
    return _number_runs(starts, rows, key, values)


def _number_runs(starts: DataFrame, rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Numbers the runs that begin at ``starts``, and finds where each ends and how many of ``rows`` it holds."""
    parts = rows.groupBy("_part").agg(F.min("_n").alias("_low"), F.max("_n").alias("_high"))
    sizes = starts.groupBy("_part").agg(F.count("*").alias("_runs"), F.min_by(F.struct("_n", "started", key), "_n").alias("_first"))
    # One row for each part: runs and records before it, and the first run that begins after it.
    every = Window.orderBy("_part")
    earlier, later = every.rowsBetween(Window.unboundedPreceding, -1), every.rowsBetween(1, Window.unboundedFollowing)
    around = parts.join(sizes, "_part", "left").select(
        "_part",
        F.coalesce(F.sum("_runs").over(earlier), F.lit(0)).alias("_runs_before"),
        F.coalesce(F.sum(F.col("_high") - F.col("_low") + 1).over(earlier), F.lit(0)).alias("_rows_before"),
        "_low",
        F.first("_first", ignorenulls=True).over(later).alias("_after"),
        F.sum(F.col("_high") - F.col("_low") + 1).over(Window.partitionBy()).alias("_all"),
    )
    place = lambda n, low, before: n - low + before
    offsets = around.select(F.col("_part").alias("_next_part"), F.col("_low").alias("_next_low"), F.col("_rows_before").alias("_next_before"))
    around = around.withColumn("_next_part", F.shiftright(F.col("_after._n"), 33).cast("int")).join(F.broadcast(offsets), "_next_part", "left")
    around = around.withColumn("_end", F.coalesce(place(F.col("_after._n"), F.col("_next_low"), F.col("_next_before")), F.col("_all")))
    within = Window.partitionBy("_part").orderBy("_n")
    at = place(F.col("_n"), F.col("_low"), F.col("_rows_before"))
    runs = starts.join(F.broadcast(around), "_part").select(
        key,
        *values,
        "started",
        (F.row_number().over(within) + F.col("_runs_before")).alias("_run"),
        (F.coalesce(F.lead(at).over(within), F.col("_end")) - at).alias("records"),
        F.coalesce(F.lead(F.struct(F.col(key).alias("key"), F.col("started").alias("at"))).over(within), F.struct(F.col(f"_after.{key}").alias("key"), F.col("_after.started").alias("at"))).alias("_next"),
    )
    first = runs.groupBy(F.col(key).alias("_key")).agg(F.min("_run").alias("_first_run"))
    ended: Column = F.when(F.col("_next.key") == F.col(key), F.col("_next.at"))
    return runs.join(first, F.col(key) == F.col("_key")).select(
        key, (F.col("_run") - F.col("_first_run") + 1).cast("long").alias("version"), *values, "started", ended.alias("ended"), F.col("records").cast("long").alias("records")
    )


def flavor_history(records: DataFrame) -> DataFrame:
    """Every version of each flavor record, with the time it was valid and how many records gave it.

    A value that comes back later starts a further version. The last version of an
    identifier has no ``valid_to``. Records without an identifier don't count.
    """
    found = change_points(records.where("mix_sid is not null"), "mix_sid", list(ORDER), RECORD_COLUMNS)
    return found.withColumnsRenamed({"started": "valid_from", "ended": "valid_to"}).select(
        "mix_sid", "version", *RECORD_COLUMNS, "valid_from", "valid_to", "records"
    )
