"""Column expressions on hand-worked rows, and number formatting against Python's own."""

import datetime as dt
import random

from pyspark.sql import functions as F

from civicledger import functions as X
from civicledger.operators.reports import contributor_key

ADDRESS_T = "array<struct<line1:string,line2:string,city:string,state:string,zip:string,longitude:string,latitude:string>>"


def _addresses(spark, rows):
    return spark.createDataFrame([(i, a) for i, a in enumerate(rows)], f"i int, addresses {ADDRESS_T}")


def test_address_cases(spark):
    rows = [
        [],
        [("1 Elm St", "Apt 2", "Okaland", "CA", "94601", None, None)],
        [("1 Elm St", None, "Oakland", "NJ", "07436", None, None)],
        [(None, None, "Fresno", "CA", "93650", None, None)],
        [("1 Elm St", None, "Fresno", None, "93650", None, None)],
        [(None, None, None, None, None, None, None)],
        None,
        [(" 2 Oak Ave ", "", " Oakland", "ca", "94612-1234", None, None), ("x", "y", "z", "CA", "1", None, None)],
    ]
    a = X.address_fields(F.col("addresses"))
    got = _addresses(spark, rows).orderBy("i").select(
        a["contributor_address"], a["city"], X.contributor_region(F.col("addresses"))).collect()
    assert [tuple(r) for r in got] == [
        ("", "", ""),
        ("1 Elm St Apt 2, Oakland CA 94601", "Oakland", "In Oakland"),
        ("1 Elm St, Oakland NJ 07436", "Oakland", "In Oakland"),
        ("", "Fresno", "Other CA City"),
        ("1 Elm St, Fresno  93650", "Fresno", "Out of State"),
        ("", None, "Out of State"),
        ("", "", ""),
        ("2 Oak Ave, Oakland ca 94612-1234", " Oakland", "Out of State"),
    ]


def test_points_print_like_python(spark):
    rng = random.Random(5)
    values = [rng.uniform(-180, 180) for _ in range(300)] + [round(rng.uniform(-180, 180), 6) for _ in range(300)]
    values += [0.0005, -0.00012, 1e-05, 2.5e-07, 38.0, 0.0, 12345678.9, 1.5e15]
    rows = [[(None, None, None, None, None, repr(v), repr(v))] for v in values]
    got = _addresses(spark, rows).orderBy("i").select(X.address_point(F.col("addresses")).alias("p")).collect()
    assert [r.p for r in got] == [f"POINT ({v!r} {v!r})" for v in values]
    odd = [[(None, None, None, None, None, "abc", "1")], [(None, None, None, None, None, None, "1")],
           [(None, None, None, None, None, "NaN", "1")], []]
    assert [r.p for r in _addresses(spark, odd).orderBy("i").select(
        X.address_point(F.col("addresses")).alias("p")).collect()] == ["", "", "", ""]


def test_dates_as_written(spark):
    df = spark.createDataFrame([("2021-12-31T20:00:00-08:00",), ("2021-02-30",), ("",), (None,), ("2024-01-05",)],
                               "raw string")
    got = [r.d for r in df.select(X.day_as_written(F.col("raw")).alias("d")).collect()]
    assert got == [dt.date(2021, 12, 31), None, None, None, dt.date(2024, 1, 5)]


def test_codes_and_names(spark):
    df = spark.createDataFrame([("IND", "Candidate or Officeholder", " Ann Lee ", "Lee 2024", "City Council District 3"),
                                ("ind", "General Purpose Committee", None, "  Friends  ", "OUSD District 4"),
                                (None, None, "X", None, None), ("RCP", "Candidate or Officeholder", None, "C", "")],
                               "e string, t string, c string, n string, o string")
    got = df.select(X.contributor_type(F.col("e")), X.contributor_category(F.col("e")),
                    X.display_name(F.col("t"), F.col("c"), F.col("n")), X.office_jurisdiction(F.col("o"))).collect()
    assert [tuple(r) for r in got] == [
        ("Individual", "Individual", "Ann Lee", "Council District"),
        ("Organization", None, "Friends", "Oakland Unified School District"),
        ("Organization", None, None, None),
        ("Organization", "Committee", None, "Citywide"),
    ]


def test_contributor_key_folds_case_and_space(spark):
    names = ["  Müller,\tHans  ", "MÜLLER, HANS", "Straße  Eva", "STRASSE EVA"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.k for r in df.select(contributor_key(F.col("n")).alias("k")).collect()]
    assert got == ["müller, hans", "müller, hans", "strasse eva", "strasse eva"]
    assert got == [" ".join(n.split()).casefold() for n in names]


def test_strip_removes_all_unicode_white_space_and_nothing_else(spark, capsys):
    spaces = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
    texts = [None, "", spaces, "a", *(f"{c}a {c} b{c}{c}" for c in spaces), "\u200ba\u200b", "\x1ca\ufeff"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", X.strip(F.col("t")).alias("s"))
    for t, s in df.collect():
        assert s == (t if t is None else t.strip(spaces))
    df.explain()
    assert "regexp" not in capsys.readouterr().out
