"""The history of the contributions table against tables built for single dates. All records are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from civicledger.operators import accounts as A
from civicledger.operators import ledger as L
from civicledger.operators.periods import newer_cover, newness, periodic_filings
from tests.builders import filing, frames

DATES = [dt.date(2019, 1, 31), dt.date(2022, 8, 1), dt.date(2024, 11, 1)]


def built_for(t, day):
    lines, filings = A.known_before(t.transactions(), t.filings(), day)
    return L.contributions(L.ledger_from_raw(t.roster(), t.filers(), filings, lines, t.expn_codes()), t.deadlines(), day)


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_what_replaces_a_filing_on_a_day(spark):
    filed = [("1", "0900-01-01", "2900-12-31", "2020-01-01"), ("2", "2020-01-01", "2020-06-30", "2020-07-01"),
             ("3", "2020-03-01", "2020-03-31", "2020-08-01"), ("4", "2020-03-31", "2020-01-01", "2020-09-01"),
             ("5", "2020-01-01", "2020-12-31", "2020-07-15")]
    f = frames(spark, [filing(n, "A", "460", a, b, d) for n, a, b, d in filed] + [filing("9", "B", "460", "2020-01-01", "2020-12-31", "2021-01-01")])
    periods = periodic_filings(f["filings"])
    days = ["1500-05-05", "2020-01-01", "2020-03-15", "2020-06-30", "2020-12-31"]
    asked = spark.createDataFrame([(n, dt.date.fromisoformat(d)) for n, *_ in filed for d in days], "filing_nid string, day date")

    def next_newer(nid, day):
        order = sorted((d, n, a, b) for n, a, b, d in filed)
        own = next(i for i, o in enumerate(order) if o[1] == nid)
        return next((n for _, n, a, b in order[own + 1:] if a <= day <= b), None)

    found = {(r.filing_nid, r.day.isoformat()): r.replaced_by and r.replaced_by.filing for r in newer_cover(periods, asked, newness()).collect()}
    assert found == {(n, d): next_newer(n, d) for n, *_ in filed for d in days}
