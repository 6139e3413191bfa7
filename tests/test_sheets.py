"""Sheet readers and cleaning on made-up lines, fuzzy pairs against brute force, and the category model's hold-out accuracy."""

from __future__ import annotations

import itertools

from sapor.jobs import sheets as J
from sapor.operators import sheets as SH
from sapor.sources import sheets as SS
from tests.conftest import rows

LINES = "path string, line_no int, line string"


def _lines(spark, path, lines):
    return spark.createDataFrame([(path, i + 1, l) for i, l in enumerate(lines)], LINES)


def test_delimited_cells(spark):
    df = _lines(spark, "sheets/v/skus.csv", ["name ,sku,sg", '"Say ""hi"", ok",224E84,1.0', "Short", "a,b,c,extra"])
    df = df.unionByName(_lines(spark, "sheets/v/new.tsv", ["A\tB", '"x\ty"\tNA']))
    got = rows(SS.read_delimited_sheets(df), "path", "line_no", "col", "header", "value")
    assert got == [
        ("sheets/v/new.tsv", 2, 0, "A", "x\ty"),
        ("sheets/v/new.tsv", 2, 1, "B", "NA"),
        ("sheets/v/skus.csv", 2, 0, "name ", 'Say "hi", ok'),
        ("sheets/v/skus.csv", 2, 1, "sku", "224E84"),
        ("sheets/v/skus.csv", 2, 2, "sg", "1.0"),
        ("sheets/v/skus.csv", 3, 0, "name ", "Short"),
        ("sheets/v/skus.csv", 3, 1, "sku", None),
        ("sheets/v/skus.csv", 3, 2, "sg", None),
        ("sheets/v/skus.csv", 4, 0, "name ", "a"),
        ("sheets/v/skus.csv", 4, 1, "sku", "b"),
        ("sheets/v/skus.csv", 4, 2, "sg", "c"),
    ]


def test_pipe_tables(spark):
    df = _lines(
        spark,
        "sheets/companies-x.md",
        ["# Title", "Some prose | with a pipe", "", "Name | Abbreviation | Website", "--- | --- | ---", "Acme | AC", "| Beta | BE | b.example |", "", "after"],
    )
    got = rows(SS.read_pipe_sheets(df), "line_no", "col", "header", "value")
    assert got == [
        (6, 0, "Name", "Acme"),
        (6, 1, "Abbreviation", "AC"),
        (6, 2, "Website", None),
        (7, 0, "Name", "Beta"),
        (7, 1, "Abbreviation", "BE"),
        (7, 2, "Website", "b.example"),
    ]


def test_pipe_tables_do_not_depend_on_chunks(spark):
    table = ["A | B", "--- | ---", "1 | 2", "3 | 4", "C | D", "|---|", "5 | 6", "end", "7 | 8"]
    df = _lines(spark, "sheets/t.md", table * 3)
    got = [rows(SS.read_pipe_sheets(df, chunk_lines=n), "line_no", "col", "header", "value") for n in (1, 2, 5, 1000)]
    assert got[0] == got[1] == got[2] == got[3]
    assert [r for r in got[0] if r[0] <= 9 and r[1] == 0] == [(3, 0, "A", "1"), (4, 0, "A", "3"), (5, 0, "A", "C"), (7, 0, "C", "5")]


def test_key_conflicts(spark):
    df = _lines(
        spark,
        "sheets/v/skus.csv",
        ["item,part,size", "Plum,P1,10", "Plum,P2,10", "Fig,P3,", "Fig,P3,", "Lime,P1,10", "plum,P9,10"],
    ).unionByName(_lines(spark, "sheets/w/skus.csv", ["item,part,size", "Plum,P1,10"]))
    clean = SH.clean_sheet(SS.read_delimited_sheets(df))
    got = {(r["path"], r["key_value"]): (r["lines"], r["disagree"]) for r in SH.find_key_conflicts(clean).collect()}
    assert got == {
        ("sheets/v/skus.csv", "Plum"): (2, True),
        ("sheets/v/skus.csv", "Fig"): (2, False),
        ("sheets/v/skus.csv", "P1"): (2, True),
        ("sheets/v/skus.csv", "P3"): (2, False),
    }


def test_scrape_logs(spark):
    # Made-up scrape log lines.
    df = _lines(spark, "sheets/v/scrape.log", ["Failed to fetch Cake Flavor PG", "Tart Honey\tPG", "Candied NF", "Plain", "  ", "Tart Honey PG"])
    df = df.unionByName(_lines(spark, "sheets/v/names.txt", ["Name NF", " Padded "]))
    got = rows(SS.read_scrape_logs(df), "name", "tag", "failed")
    assert got == [
        ("Cake Flavor", None, True),
        ("Candied", "NF", False),
        ("Name NF", None, False),
        ("Padded", None, False),
        ("Plain", None, False),
        ("Tart Honey", "PG", False),
    ]


def test_clean_ranges_readings(spark):
    cells = spark.createDataFrame(
        [
            ("p", 2, 0, "Recommended Use Rate", ".5-5%"),
            ("p", 3, 0, "Recommended Use Rate", "0.50%"),
            ("p", 4, 0, "Recommended Use Rate", ".5 - 4%"),
            ("p", 5, 0, "Recommended Use Rate", "0.25 – 2.00%"),
            ("p", 6, 0, "Recommended Use Rate", "lots"),
            ("p", 2, 1, "FP (F˚)", ">199.4"),
            ("p", 3, 1, "FP (F˚)", " ND"),
            ("p", 4, 1, "FP (F˚)", "At Lab"),
            ("p", 5, 1, "FP (F˚)", "n"),
            ("p", 6, 1, "FP (F˚)", ""),
            ("p", 7, 1, "Weight Per Gallon", "$9.30"),
            ("p", 8, 1, "Weight Per Gallon", ' "8.5" '),
        ],
        "path string, line_no int, col int, header string, value string",
    )
    clean = SH.clean_sheet(cells)
    assert {r["column"] for r in clean.collect()} == {"recommended_use_rate", "fp_f", "weight_per_gallon"}
    ranges = rows(SH.standardize_ranges(clean), "line_no", "low", "high", "parsed")
    assert ranges == [(2, 0.5, 5.0, True), (3, 0.5, 0.5, True), (4, 0.5, 4.0, True), (5, 0.25, 2.0, True), (6, None, None, False)]
    readings = rows(SH.standardize_readings(clean), "line_no", "reading", "status")
    assert readings == [
        (2, 199.4, "lower_bound"),
        (3, None, "not_detected"),
        (4, None, "pending"),
        (5, None, "invalid"),
        (6, None, "missing"),
        (7, None, "invalid"),
        (8, 8.5, "exact"),
    ]


def test_name_key(spark):
    names = ["Cake (Yellow)", "Cake-Yellow", "Soft Bar **", "Tart Honey Flavor", "FLAVOR", "Açaí  Mix"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(SH.name_key("n")).collect()]
    assert got == ["cake yellow", "cake yellow", "soft bar", "tart honey", "", "açaí mix"]


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_pairs_match_brute_force(spark):
    keys = [
        "moscato", "moscoto", "moscat", "mascato", "vanilla bean", "vanila bean", "vanilla beans", "banana",
        "bananas", "cherry pie", "cheery pie", "cherry", "strawberry", "strawbery", "straw berry", "abcdef", "abcxyz",
        "ab", "café au lait", "cafe au lait",
    ]
    df = spark.createDataFrame([("f1", k) for k in keys] + [("f2", "moscato"), ("f2", "muscato")], "folder string, name_key string")
    got = sorted(tuple(r) for r in SH.fuzzy_pairs(df, "folder", "name_key").collect())
    expected = []
    for folder, ks in (("f1", keys), ("f2", ["moscato", "muscato"])):
        for a, b in itertools.combinations(sorted(set(ks)), 2):
            if len(a) >= 6 and len(b) >= 6:
                d = _levenshtein(a, b)
                if d <= 2:
                    expected.append((folder, a, b, d))
    assert got == sorted(expected)


def test_category_holdout_accuracy(spark, sf001):
    assert J.category_holdout_accuracy(spark, sf001) >= 0.75


def test_directory_check_statuses(spark):
    cells = spark.createDataFrame(
        [
            ("sheets/companies-a.md", 9, 0, "Name", "Acme"), ("sheets/companies-a.md", 9, 1, "Abbreviation", "AC"),
            ("sheets/companies-a.md", 10, 0, "Name", "Acme"), ("sheets/companies-a.md", 10, 1, "Abbreviation", "XX"),
            ("sheets/companies-a.md", 11, 0, "Name", "Nobody"),
        ],
        "path string, line_no int, col int, header string, value string",
    )
    vendors = spark.createDataFrame([(3, "Acme", "a", "AC"), (2, "Acme", "a", "ZZ")], "id bigint, name string, slug string, code string")
    got = rows(SH.vendor_directory_check(SH.directory_rows(cells), vendors), "line_no", "status", "master_id")
    assert got == [(9, "match", 3), (10, "code_differs", 2), (11, "missing", None)]


def test_quoted_cells_may_be_very_long(spark):
    cell = 'a""b,' * 200_000
    lines = [("sheets/x/skus.csv", 1, "name,note"), ("sheets/x/skus.csv", 2, f'Cake,"{cell}"')]
    got = SS.read_delimited_sheets(spark.createDataFrame(lines, "path string, line_no int, line string"))
    assert max(len(v) for r in got.collect() for v in r if isinstance(v, str)) >= 800_000


def test_each_fact_comes_from_its_first_line(spark):
    """Sheet lines and a catalog made up for the test; every fact of the product stands on another line."""
    from sapor.plans.enrich import enrich_catalog
    from tests import feeds

    folder = "sheets/orvane-1a"
    lines = _lines(spark, "sheets/companies-1.md", ["Name | Abbreviation | Website", "--- | --- | ---", "Orvane | OV | x"])
    lines = lines.unionByName(_lines(spark, f"{folder}/a.csv", ["name,flavor_category,flash_point", "Fig Jam,,>200", "fig-jam **,NA,", "Plum,,"]))
    lines = lines.unionByName(_lines(spark, f"{folder}/b.csv", ["name,flavor_category,usage_rate,part", "Fig Jam Flavor,Fruit,n,", "Fig Jam,Nut,.5-5%,P1"]))
    lines = lines.unionByName(_lines(spark, f"{folder}/c.csv", ["name,fp_f,acetoin_ppm,part", "FIG JAM,190.5,ND,P2"]))
    master = feeds.catalog(spark, vendors=[(1, "Orvane", None, "OV")], flavors=[(5, 1, "Fig Jam", None, None), (6, 1, "Plum", None, None), (7, 1, "Pear", None, None), (8, 2, "Plum", None, None)])
    got = {r.id: tuple(r)[3:] for r in enrich_catalog(lines, master).collect()}
    assert got == {5: ("Fruit", None, "P1", 0.5, 5.0, 190.5, None, None, "ND"), 6: (None,) * 9}
