"""Cleaning and combining vendor sheets.

Sheets come in long form, one cell per row (:mod:`sapor.sources.sheets`). Here
cells are tidied, use rates and lab readings get numbers and statuses, repeated
keys are reported, and each vendor folder's sheets are joined on a forgiving
product-name key. All of it is built-in column expressions, aggregates and
equi-joins; misspellings are found by :mod:`sapor.operators.misspellings`, never by all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sapor.operators.misspellings import near_keys
from sapor.session import work_root
from sapor.sources.sheets import file_name, folder_of, read_delimited_sheets, read_pipe_sheets, scrape_names

_SPACE = r"[\s\h\p{Z}]"
NUMBER = r"(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# Reading columns, by their cleaned names.
READING_COLUMNS = (
    "specific_gravity",
    "specific_gravity_kg_l",
    "flash_point",
    "fp_f",
    "weight_per_gallon",
    "natural_diacetyl_ppm",
    "acetyl_propionyl_ppm",
    "acetoin_ppm",
)
GRAVITY_COLUMNS = ("specific_gravity", "specific_gravity_kg_l")
DIRECTORY_PREFIX = "companies-"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def snake(header) -> Column:
    """Lower-cased, runs of characters other than a-z and 0-9 made ``_``, outer ``_`` removed."""
    return F.regexp_replace(F.regexp_replace(F.lower(_c(header)), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")


def clean_value(value) -> Column:
    """Outer white space removed (Unicode spaces included), enclosing quotes removed, blank and ``NA`` made null."""
    v = F.regexp_replace(_c(value), rf"^{_SPACE}+|{_SPACE}+$", "")
    quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    v = F.when(quoted, F.regexp_replace(v.substr(F.lit(2), F.length(v) - 2), '""', '"')).otherwise(v)
    return F.when((v == "") | (v == "NA"), F.lit(None)).otherwise(v)


def sheet_cells(lines: DataFrame) -> DataFrame:
    """All delimited and pipe-table cells of the sheets, in long form."""
    return read_delimited_sheets(lines).unionByName(read_pipe_sheets(lines))


def clean_sheet(cells: DataFrame) -> DataFrame:
    return cells.select("path", "line_no", "col", snake("header").alias("column"), clean_value("value").alias("value"))


def standardize_ranges(clean: DataFrame) -> DataFrame:
    """``low`` and ``high`` percent from ``0.50%``, ``.5-5%``, ``.5 - 4%`` or ``0.25 – 2.00%``; ``parsed`` tells whether it fit."""
    rows = clean.where(F.col("column").contains("use_rate") | F.col("column").contains("usage_rate"))
    v = F.col("value")
    single = rf"^({NUMBER})%?$"
    pair = rf"^({NUMBER})%?{_SPACE}*[-–]{_SPACE}*({NUMBER})%$"
    is_single = v.rlike(single)
    is_pair = v.rlike(pair)
    low = F.when(is_single, F.regexp_extract(v, single, 1)).when(is_pair, F.regexp_extract(v, pair, 1))
    high = F.when(is_single, F.regexp_extract(v, single, 1)).when(is_pair, F.regexp_extract(v, pair, 2))
    return rows.select(
        "path",
        "line_no",
        "column",
        "value",
        low.cast("double").alias("low"),
        high.cast("double").alias("high"),
        F.coalesce(is_single | is_pair, F.lit(False)).alias("parsed"),
    )


def standardize_readings(clean: DataFrame) -> DataFrame:
    """A number and a status per reading cell: exact, lower_bound, not_detected, pending, missing or invalid."""
    rows = clean.where(F.col("column").isin(*READING_COLUMNS))
    v = F.col("value")
    lower_bound = rf"^>{_SPACE}*({DECIMAL})$"
    status = (
        F.when(v.isNull(), F.lit("missing"))
        .when(F.lower(v) == "nd", F.lit("not_detected"))
        .when(F.lower(v) == "at lab", F.lit("pending"))
        .when(v.rlike(lower_bound), F.lit("lower_bound"))
        .when(v.rlike(rf"^{DECIMAL}$"), F.lit("exact"))
        .otherwise(F.lit("invalid"))
    )
    reading = (
        F.when(status == "lower_bound", F.regexp_extract(v, lower_bound, 1))
        .when(status == "exact", v)
    )
    return rows.select("path", "line_no", "column", "value", reading.cast("double").alias("reading"), status.alias("status"))


def find_key_conflicts(clean: DataFrame) -> DataFrame:
    """Product names (first column) or part numbers (column ``part``) repeated within a file, and whether the rows differ."""
    line_sig = clean.groupBy("path", "line_no").agg(
        F.to_json(F.array_sort(F.collect_list(F.struct("col", "value")))).alias("sig")
    )
    keys = clean.where(((F.col("col") == 0) | (F.col("column") == "part")) & F.col("value").isNotNull()).select(
        "path", "line_no", F.col("column").alias("key_column"), F.col("value").alias("key_value")
    )
    return (
        keys.join(line_sig, ["path", "line_no"])
        .groupBy("path", "key_column", "key_value")
        .agg(F.count_distinct("line_no").alias("lines"), (F.count_distinct("sig") > 1).alias("disagree"))
        .where(F.col("lines") > 1)
    )


def name_key(name) -> Column:
    """A forgiving product-name key.

    Lower-cased, ``**`` deleted, a final word ``flavor`` deleted, every run of
    characters that are not Unicode letters or digits made one space, trimmed.
    ``Cake (Yellow)`` and ``Cake-Yellow`` share ``cake yellow``.
    """
    k = F.regexp_replace(F.lower(_c(name)), r"\*\*", "")
    k = F.regexp_replace(k, r"(?<![\p{L}\p{N}])flavor(?=[^\p{L}\p{N}]*$)", "")
    k = F.regexp_replace(k, r"[^\p{L}\p{N}]+", " ")
    return F.trim(k)


def _product_names(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """First-column sheet values and scrape names per vendor folder, with an order: sheet rows first, then scrape names."""
    sheet = clean.where((F.col("col") == 0) & F.col("value").isNotNull()).select(
        "path", "line_no", F.col("value").alias("name"), F.lit(0).alias("kind")
    )
    scraped = scrape_names(lines).select("path", "line_no", "name", F.lit(1).alias("kind"))
    rows = sheet.unionByName(scraped).withColumn("folder", folder_of("path"))
    return rows.where(~file_name("path").startswith(DIRECTORY_PREFIX)).withColumn("name_key", name_key("name"))


def _gravity_value(value: Column) -> Column:
    """A gravity cell compared as a number when it is one (so 1.02 equals 1.020), else as text."""
    return F.coalesce(value.try_cast("decimal(38,18)").cast("string"), value)


def combine_sheets(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per vendor folder and name key: first name seen, number of files holding it, gravity disagreement."""
    names = _product_names(lines, clean).where(F.col("name_key") != "")
    gravity = clean.where(F.col("column").isin(*GRAVITY_COLUMNS) & F.col("value").isNotNull()).select(
        "path", "line_no", _gravity_value(F.col("value")).alias("gravity")
    )
    with_g = names.join(gravity, ["path", "line_no"], "left")
    return (
        with_g.groupBy("folder", "name_key")
        .agg(
            F.min(F.struct("kind", "path", "line_no", "name")).alias("first"),
            F.count_distinct("path").cast("int").alias("files"),
            F.count_distinct("gravity").alias("_g"),
        )
        .select(
            "folder",
            "name_key",
            F.col("first.name").alias("name"),
            "files",
            (F.col("files") > 1).alias("matched"),
            (F.col("_g") > 1).alias("gravity_disagree"),
        )
    )


def fuzzy_pairs(keys: DataFrame, group: str, key: str, max_distance: int = 2, min_length: int = 6) -> DataFrame:
    """Pairs of distinct keys in one group within ``max_distance`` edits (Levenshtein, on code points)."""
    work_root(keys.sparkSession)
    long_enough = keys.where(F.length(key) >= min_length).select(group, F.col(key).alias("key")).distinct().checkpoint(eager=True)
    return near_keys(long_enough, long_enough, [group], max_distance).where("key_a < key_b")


def fuzzy_sheet_matches(combined: DataFrame) -> DataFrame:
    return fuzzy_pairs(combined, "folder", "name_key").select("folder", "key_a", "key_b", "distance")


def directory_rows(cells: DataFrame) -> DataFrame:
    """Rows of the companies directories: path, line number, name and abbreviation (white space trimmed)."""
    d = cells.where(F.col("path").rlike(r"^sheets/companies-[^/]*\.md$"))
    d = d.where(F.col("header").isin("Name", "Abbreviation", "Website"))
    return d.groupBy("path", "line_no").agg(
        F.max(F.when(F.col("header") == "Name", F.col("value"))).alias("name"),
        F.max(F.when(F.col("header") == "Abbreviation", F.col("value"))).alias("abbreviation"),
        F.max(F.when(F.col("header") == "Website", F.col("value"))).alias("website"),
    ).select(
        "path",
        "line_no",
        F.regexp_replace("name", rf"^{_SPACE}+|{_SPACE}+$", "").alias("name"),
        F.regexp_replace("abbreviation", rf"^{_SPACE}+|{_SPACE}+$", "").alias("abbreviation"),
        "website",
    )


def vendor_directory_check(directory: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each directory line against the vendor master: ``match`` (name and code), ``code_differs`` (name only) or ``missing``."""
    by_both = (
        vendors.where(F.col("name").isNotNull() & F.col("code").isNotNull())
        .groupBy(F.col("name"), F.col("code").alias("abbreviation"))
        .agg(F.min("id").alias("both_id"))
    )
    by_name = vendors.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("id").alias("name_id"))
    rows = directory.join(by_both, ["name", "abbreviation"], "left").join(by_name, "name", "left")
    status = (
        F.when(F.col("both_id").isNotNull(), F.lit("match"))
        .when(F.col("name_id").isNotNull(), F.lit("code_differs"))
        .otherwise(F.lit("missing"))
    )
    return rows.select(
        "path",
        F.col("line_no").cast("int").alias("line_no"),
        "name",
        "abbreviation",
        status.alias("status"),
        F.coalesce("both_id", "name_id").cast("bigint").alias("master_id"),
    )
