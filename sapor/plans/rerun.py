"""Repeating one load until the catalog stops changing.

Run 1 loads the pages into the prior catalog; each later run loads the same
pages into the catalog the previous run wrote. A run that leaves all four
tables unchanged, as multisets of rows, ends the loop. Each run's catalog is
written as its own version, so the loop reads only what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.plans import load as L
from sapor.sources.catalog import TABLES, Catalog, read_version


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two tables with the same columns."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def same_catalog(a: Catalog, b: Catalog) -> bool:
    return all(same_rows(a.table(t), b.table(t)) for t in TABLES)


def rerun_to_fixpoint(pages: DataFrame, prior: Catalog, root: str, max_runs: int = 10, **kwargs) -> DataFrame:
    """Outcome counts ``(run, entity, outcome, n)`` for every run, up to and including the first unchanged one."""
    spark = pages.sparkSession
    flavors, vendors = L.read_feed(pages)
    current = prior.conformed()
    reports = []
    for run in range(1, max_runs + 1):
        result = L.load(flavors, vendors, current, **kwargs)
        version = f"run-{run:04d}"
        L.publish(result, root, version)
        written = read_version(spark, root, version)
        counts = (
            result.outcomes.groupBy("entity", "outcome")
            .agg(F.count("*").alias("n"))
            .select(F.lit(run).alias("run"), "entity", "outcome", "n")
        )
        report_path = f"{root.rstrip('/')}/reports/{version}"
        counts.write.mode("errorifexists").parquet(report_path)
        reports.append(spark.read.parquet(report_path))
        unchanged = same_catalog(current, written)
        current = written
        if unchanged:
            break
    else:
        raise RuntimeError(f"the catalog still changed after {max_runs} runs")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
