"""Rows that are rare in real exports: no record type, period bounds that are no dates, odd coordinates."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicledger.functions.address import address_point
from civicledger.operators import periods as P
from civicledger.operators import reconcile as R
from civicledger.operators.reports import casefold
from civicledger.schemas import FILINGS, TRANSACTIONS


def filing(nid, start, end):
    return (nid, "2024-01-01", ("FPPC460",), ("A", "Committee", {}),
            (None, None, start, end, "2024-02-01", f"2024-02-01T10:00:0{nid}.0000000-08:00"))


def line(nid, day, kind, amount=5):
    return (nid, "A", "NAME", amount, "F460A", (f"T{nid}", "IND", day, None, None, kind), [])


@pytest.fixture(scope="module")
def filings(spark):
    return spark.createDataFrame([filing("1", "2024-01-01", "2024-01-31"), filing("2", "2024-13-45", "2024-01-31")],
                                 FILINGS)


def test_lines_without_record_type_are_kept_or_dropped(spark, filings):
    lines = spark.createDataFrame([line("1", "2024-01-05", None, Decimal(5)), line("9", "2024-01-05", None, Decimal(7)),
                                   line("2", "2024-01-05", "RCPT", Decimal(9)), line("9", "2024-01-05", "S497", Decimal(1))],
                                  TRANSACTIONS)
    total = R.reconciliation_impact(lines, filings).first()
    assert (total.lines, total.kept_lines, total.dropped_lines, total.dropped_amount) == (4, 2, 2, 16)
    dropped = {r.filing_nid: (r.reason, r.owner_filing_nid) for r in R.dropped_by_reconciliation(lines, filings).collect()}
    assert dropped == {"9": ("not_periodic", "1"), "2": ("superseded", "1")}


def test_filings_with_invalid_bounds_are_listed_and_own_nothing(spark, filings):
    periods = P.periodic_filings(filings)
    assert {r.filing_nid: r.from_date for r in periods.collect()} == {"1": dt.date(2024, 1, 1), "2": None}
    assert {r.filing_nid: r.priority for r in P.filing_priority(periods).collect()} == {"2": 1, "1": 2}
    assert {r.filing_nid for r in P.period_ownership(periods).collect()} == {"1"}


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_priority_ranks_every_filing_at_any_partitioning(spark, data_root, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        periods = P.periodic_filings(spark.read.parquet(f"{data_root}/sf0.1/v2_filings.parquet"))
        ranks = P.filing_priority(periods).groupBy("filer_nid").agg(
            F.count("*").alias("n"), F.countDistinct("priority").alias("d"), F.max("priority").alias("last"))
        assert ranks.where("n != d or n != last").count() == 0
        assert ranks.agg(F.sum("n")).first()[0] == periods.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_only_decimal_coordinates_make_a_point(spark):
    rows = [("1.5", "2"), ("1.5d", "2"), ("0x1p3", "2"), (" -1e1 ", ".5"), ("NaN", "1"), (None, "1")]
    df = spark.createDataFrame([([("", "", "", "", "", a, b)],) for a, b in rows],
                               "a array<struct<line1:string,line2:string,city:string,state:string,zip:string,"
                               "longitude:string,latitude:string>>")
    assert [r[0] for r in df.select(address_point(F.col("a"))).collect()] == [
        "POINT (1.5 2.0)", "", "", "POINT (-10.0 0.5)", "", ""]


def test_case_folding(spark):
    names = ["Straße", "ΌΣΟΣ", "ſµ", "ﬁ", "ABC", "և"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(casefold(F.col("n"))).collect()] == [n.casefold() for n in names]
