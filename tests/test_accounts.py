"""Changes between publications, and lines that must count once. All records are made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from civicledger.operators import accounts as A
from civicledger.operators.profile import amended_amount_changes
from tests.builders import filing, frames, line, roster_row

EARLY, LATE = dt.date(2022, 8, 1), dt.date(2024, 11, 1)


def _rows(df):
    return Counter({tuple(r)[2:]: r.copies if r.change == "added" else -r.copies for r in df.collect()})


def test_table_changes_count_copies_and_nulls(spark):
    earlier = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("c", None)], "x string, y int")
    later = spark.createDataFrame([("a", 1), (None, 2), (None, 2), (None, 2), ("c", None)], "x string, y int")
    assert {tuple(r) for r in A.table_changes(earlier, later).collect()} == {("withdrawn", 1, "a", 1), ("added", 2, None, 2)}


def test_summary_counts_lines_once(spark):
    made = line("1", "A", "T1", "2024-01-05", "F460A", amount=10)
    f = frames(spark, filings=[filing("1", "A", "460", "2024-01-01", "2024-01-31", "2024-02-01")] * 2,
               lines=[made, made, line("1", "A", "T2", "2024-01-06", "F460E", code="CMP", amount=4)],
               filers=[("A", None, {"CA SOS": "9"})],
               roster=[roster_row("9"), roster_row("9", end=dt.date(2023, 1, 1), candidate="Sam Roe")])
    row, = A.committee_activity_summary(f["transactions"], f["filings"], f["filers"], f["roster"], f["deadlines"], LATE).collect()
    assert (row.contributions, row.received, row.payments, row.spent, row.net) == (1, Decimal(10), 1, Decimal(4), Decimal(6))


def test_amount_changes_keep_lines_without_an_id_together(spark):
    f = frames(spark, lines=[line("1", "A", None, None, "F460A", amount=1), line("2", "A", None, None, "F460A", amount=2),
                             line("3", "A", None, None, "F460A", amount=2), line("1", "A", "T", None, "F460A", amount=1)])
    assert [tuple(r) for r in amended_amount_changes(f["transactions"]).collect()] == [("A", None, 3, Decimal(1), Decimal(2))]


def test_late_contributions_are_looked_up_in_periods_of_any_length(spark):
    """A period of two thousand years, as a mistyped date makes it, costs no row per day."""
    periods = [filing("1", "A", "460", "0100-01-01", "2100-01-01", "2024-02-01"),
               filing("2", "B", "460", "2024-01-01", "2024-01-31", "2024-02-01")]
    late = [("A", "T1", "2024-01-05"), ("A", "T2", "1950-07-01"), ("A", "T3", "2100-01-02"), ("B", "T4", "2024-01-31"),
            ("B", "T5", "2024-02-01")]
    f = frames(spark, filings=periods, lines=[line("1", "A", "T1", "2024-01-05", "F460A", amount=5)] + [
        line(f"9{filer}", filer, tran, day, "F497P1", amount=5, rec_type="S497") for filer, tran, day in late])
    found = {r.tran_id: r.status for r in A.late_contribution_follow_up(f["transactions"], f["filings"]).collect()}
    assert found == {"T1": "confirmed", "T2": "missing", "T3": "pending", "T4": "missing", "T5": "pending"}
