"""Vendor product sheets from their raw lines, in long form (one cell per row, all text).

``sheet_lines`` holds ``(path, line_no, line)``. Files are told apart by name:
CSV and TSV sheets, Markdown pipe tables (the companies directory among them),
and name lists and scrape logs. Nothing is typed here, so an SKU like
``224E84`` stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A cell: a quoted run with doubled quotes inside, or anything up to the next separator.
# The look-behind anchors every cell at the line start or right after a separator.
# Possessive runs need no stack, so a cell may be of any length.
_CELL = '(?<=^|{sep})("[^"]*+(?:""[^"]*+)*+"|[^{sep}]*+)'
_RULE = r"^[ :|-]*-[ :|-]*$"
# Lines of one file that a task puts in order at a time; longer files are spread over several tasks.
_CHUNK_LINES = 50_000

# Reference SQL (DuckDB) for read_scrape_logs.
READ_SCRAPE_LOGS_SQL = r"""
WITH s AS (
  SELECT line,
         regexp_extract(path, '([^/]*)$', 1) AS fname,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
  FROM sheet_lines
  WHERE regexp_extract(path, '([^/]*)$', 1) IN ('names.txt', 'scrape.log')
), t AS (
  SELECT folder,
         starts_with(line, 'Failed to fetch ') AS failed,
         CASE WHEN starts_with(line, 'Failed to fetch ') THEN regexp_replace(substr(line, 17), ' (PG|NF)$', '')
              WHEN fname = 'scrape.log' AND regexp_matches(line, '[ \t]+(PG|NF)$') THEN regexp_replace(line, '[ \t]+(PG|NF)$', '')
              ELSE line END AS raw_name,
         CASE WHEN NOT starts_with(line, 'Failed to fetch ') AND fname = 'scrape.log'
                   AND regexp_matches(line, '[ \t]+(PG|NF)$') THEN regexp_extract(line, '(PG|NF)$', 1) END AS tag
  FROM s
)
SELECT DISTINCT folder, name, tag, failed FROM (
  SELECT folder, regexp_replace(raw_name, '^[\t\n\x0B\f\r \p{Z}]+|[\t\n\x0B\f\r \p{Z}]+$', '', 'g') AS name, tag, failed FROM t
) WHERE name <> ''
"""


def folder_of(path) -> Column:
    """The path without its last segment."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def file_name(path) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def _split_delimited(line: Column, sep: str) -> Column:
    pattern = _CELL.format(sep=sep)
    return F.regexp_extract_all(line, F.lit(pattern), 1)


def _unquote_all(cells: Column) -> Column:
    return F.transform(
        cells,
        lambda c: F.when(
            c.startswith('"') & c.endswith('"') & (F.length(c) >= 2),
            F.regexp_replace(c.substr(F.lit(2), F.length(c) - 2), '""', '"'),
        ).otherwise(c),
    )


def read_delimited_sheets(lines: DataFrame) -> DataFrame:
    """Every CSV (comma) and TSV (tab) sheet: line 1 is the header; one row per later line and header position."""
    src = lines.where(F.col("path").endswith(".csv") | F.col("path").endswith(".tsv"))
    cells = (
        F.when(F.col("path").endswith(".tsv"), _split_delimited(F.col("line"), "\t"))
        .otherwise(_split_delimited(F.col("line"), ","))
    )
    split = src.select("path", "line_no", _unquote_all(cells).alias("cells"))
    headers = split.where(F.col("line_no") == 1).select("path", F.col("cells").alias("headers"))
    rows = split.where(F.col("line_no") > 1).join(headers, "path")
    return rows.select(
        "path",
        "line_no",
        F.posexplode("headers").alias("col", "header"),
        "cells",
    ).select(
        "path",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("col").cast("int").alias("col"),
        "header",
        F.try_element_at("cells", F.col("col") + 1).alias("value"),
    )


def _pipe_cells(line: Column) -> Column:
    """Cells between pipes; a leading or trailing pipe makes no cell; trimmed of ASCII spaces only."""
    body = F.regexp_replace(F.regexp_replace(line, r"^ *\|", ""), r"\| *$", "")
    return F.transform(F.split(body, r"\|", -1), lambda c: F.trim(c))


def read_pipe_sheets(lines: DataFrame, chunk_lines: int = _CHUNK_LINES) -> DataFrame:
    """Every pipe table in ``.md`` files: header line, rule line, then rows up to the first line without a pipe.

    A line is a row when the latest rule line (one right after a line with a pipe,
    its header) is more recent than the latest line without a pipe. Both are running
    maxima within chunks of a file; what the earlier chunks end with is joined to each.
    """
    line_no, has_pipe = F.col("line_no"), F.col("line").contains("|")
    home = F.floor(line_no / chunk_lines)
    # A chunk's last line also goes to the next chunk, whose first line may be its rule.
    md = lines.where(F.col("path").endswith(".md")).select(
        "path", "line_no", "line", F.explode(F.array_distinct(F.array(home, F.floor((line_no + 1) / chunk_lines)))).alias("chunk")
    )
    in_order = Window.partitionBy("path", "chunk").orderBy("line_no")
    marks = (
        md.withColumn("above", F.first("line").over(in_order.rangeBetween(-1, -1)))
        .where(F.col("chunk") == home)
        .withColumn("is_rule", F.coalesce(F.col("line").rlike(_RULE) & F.col("above").contains("|"), F.lit(False)))
        .select(
            "path",
            "chunk",
            "line_no",
            "line",
            F.when(F.col("is_rule"), F.struct("line_no", F.col("above").alias("header"))).alias("rule"),
            F.when(~has_pipe & ~F.col("is_rule"), line_no).alias("stop"),
        )
    )
    earlier = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        marks.groupBy("path", "chunk")
        .agg(F.max("rule").alias("rule"), F.max("stop").alias("stop"))
        .select("path", "chunk", F.max("rule").over(earlier).alias("old_rule"), F.max("stop").over(earlier).alias("old_stop"))
    )
    rows = (
        marks.withColumn("rule", F.max("rule").over(in_order))
        .withColumn("stop", F.max("stop").over(in_order))
        .join(carried, ["path", "chunk"])
        .withColumn("rule", F.coalesce("rule", "old_rule"))
        .withColumn("stop", F.coalesce("stop", "old_stop", F.lit(-1)))
        .where(has_pipe & (line_no > F.col("rule.line_no")) & (F.col("stop") < F.col("rule.line_no")))
    )
    return (
        rows.select("path", "line_no", F.posexplode(_pipe_cells(F.col("rule.header"))).alias("col", "header"), _pipe_cells(F.col("line")).alias("cells"))
        .select(
            "path",
            F.col("line_no").cast("int").alias("line_no"),
            F.col("col").cast("int").alias("col"),
            "header",
            F.try_element_at("cells", F.col("col") + 1).alias("value"),
        )
    )


def read_scrape_logs(lines: DataFrame) -> DataFrame:
    """Distinct ``(folder, name, tag, failed)`` from ``names.txt`` lists and ``scrape.log`` files.

    A ``Failed to fetch`` line is tested first (it may end in a tag, which is
    dropped); a log line ending in white space and ``PG`` or ``NF`` carries that
    tag; any other line is a bare name.
    """
    return scrape_names(lines).select("folder", "name", "tag", "failed").distinct()


def scrape_names(lines: DataFrame) -> DataFrame:
    """Per line of name lists and scrape logs: folder, name, tag and failure flag (with path and line_no)."""
    src = lines.where(file_name("path").isin("names.txt", "scrape.log"))
    line = F.col("line")
    failed = line.startswith("Failed to fetch ")
    is_log = file_name("path") == "scrape.log"
    tagged = is_log & line.rlike(r"[ \t]+(PG|NF)$")
    name = (
        F.when(failed, F.regexp_replace(F.expr("substring(line, 17)"), r" (PG|NF)$", ""))
        .when(tagged, F.regexp_replace(line, r"[ \t]+(PG|NF)$", ""))
        .otherwise(line)
    )
    tag = F.when(~failed & tagged, F.regexp_extract(line, r"(PG|NF)$", 1))
    trimmed = F.regexp_replace(name, r"^[\s\h\p{Z}]+|[\s\h\p{Z}]+$", "")
    return (
        src.select(
            "path",
            "line_no",
            folder_of("path").alias("folder"),
            trimmed.alias("name"),
            tag.alias("tag"),
            failed.alias("failed"),
        )
        .where(F.col("name") != "")
    )
