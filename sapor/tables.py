"""Access to the catalog and feed tables stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Tables:
    """Reads ``<root>/<name>.parquet``; each read is lazy, so Catalyst prunes columns and pushes filters."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def feed_pages(self) -> DataFrame:
        return self.read("feed_pages")

    @property
    def download_runs(self) -> DataFrame:
        return self.read("download_runs")

    @property
    def sheet_lines(self) -> DataFrame:
        return self.read("sheet_lines")
