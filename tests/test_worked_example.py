"""A hand-worked amendment case, end to end, with expected values worked out by reading the rules."""

import datetime as dt
from decimal import Decimal

import pytest

from civicledger.operators import ledger as L
from civicledger.operators import periods as P
from civicledger.operators import reconcile as R
from tests.builders import filing, frames, line, roster_row

D = dt.date
AS_OF = D(2024, 10, 24)


@pytest.fixture(scope="module")
def case(spark):
    filings = [
        filing("A", "N1", 460, "2024-01-01", "2024-06-30", "2024-07-15"),
        filing("B", "N1", 460, "2024-01-01", "2024-06-30", "2024-07-31", seq=1, amendment="Amendment"),
        filing("C", "N1", 465, "2024-03-01", "2024-03-31", "2024-08-10"),
        filing("D", "N1", 460, "2024-06-15", "2024-09-21", "2024-09-26"),
        filing("E", "N1", 460, None, "2024-06-30", "2024-09-27"),
        filing("G", "N1", 497, None, None, "2024-09-26"),
        filing("H", "N1", 497, None, None, "2024-09-25"),
        filing("I", "N1", 497, None, None, "2024-10-01"),
        filing("Z", "N2", 460, "2024-01-01", "2024-06-30", "2024-07-01"),
    ]
    lines = [
        line("A", "N1", "t1", "2024-02-10", "F460A", amount="100"),
        line("B", "N1", "t1", "2024-02-10", "F460A", amount="100"),
        line("B", "N1", "t2", "2024-03-15", "F460A", amount="50"),
        line("B", "N1", "t3", "2024-06-14", "F460C", amount="25"),
        line("B", "N1", "t4", "2024-06-15", "F460A", amount="10"),
        line("D", "N1", "t5", "2024-09-21", "F460A", amount="200"),
        line("D", "N1", "t6", "2024-09-22", "F460A", amount="5"),
        line("A", "N1", "t7", None, "F460E", code="LIT", amount="30", rec_type="EXPN"),
        line("D", "N1", "t8", "2024-07-04", "F460E", code="IND", amount="40", rec_type="EXPN"),
        line("E", "N1", "t9", "2024-05-01", "F460A", amount="60"),
        line("G", "N1", "t10", "2024-09-25", "F497P1", amount="1000", rec_type="S497"),
        line("H", "N1", "t11", "2024-09-24", "F497P1", amount="2000", rec_type="S497"),
        line("Z", "N2", "t12", "2024-02-10", "F460A", amount="70"),
    ]
    filers = [("N1", "Pat Doe", {"CA SOS": "S1"}), ("N2", None, {"CA SOS": "S2"})]
    roster = [roster_row("S1", end=D(2024, 9, 21))]
    codes = [("LIT", "literature"), ("IND", "independent expenditure"), ("IND", "independent spending ")]
    deadlines = [(D(2024, 11, 5), D(2024, 1, 1), D(2024, 6, 30), D(2024, 7, 31)),
                 (D(2024, 11, 5), D(2024, 7, 1), D(2024, 9, 21), D(2024, 9, 26)),
                 (D(2024, 11, 5), D(2024, 9, 22), D(2024, 10, 19), D(2024, 10, 24))]
    return frames(spark, filings, lines, filers, roster, codes, deadlines)


def test_owned_ranges(case):
    runs = P.period_ownership(P.periodic_filings(case["filings"])).collect()
    got = sorted((r.filing_nid, r.lo, r.hi) for r in runs)
    assert got == sorted([
        ("B", D(2024, 1, 1), D(2024, 2, 29)), ("B", D(2024, 4, 1), D(2024, 6, 14)),
        ("C", D(2024, 3, 1), D(2024, 3, 31)), ("D", D(2024, 6, 15), D(2024, 9, 21)),
        ("Z", D(2024, 1, 1), D(2024, 6, 30)),
    ])


def test_reconciliation_keeps(case):
    kept = R.reconcile_transactions(case["transactions"], case["filings"]).collect()
    got = sorted((r.filingNid, r.transaction.tranId) for r in kept)
    assert got == sorted([("B", "t1"), ("B", "t3"), ("D", "t5"), ("A", "t7"), ("D", "t8"), ("G", "t10"),
                          ("H", "t11"), ("Z", "t12")])


def test_dropped_reasons(case):
    dropped = R.dropped_by_reconciliation(case["transactions"], case["filings"]).collect()
    got = sorted((r.filing_nid, r.tran_id, r.owner_filing_nid, r.reason) for r in dropped)
    assert got == sorted([("A", "t1", "B", "superseded"), ("B", "t2", "C", "superseded"),
                          ("B", "t4", "D", "superseded"), ("D", "t6", None, "outside_period"),
                          ("E", "t9", "B", "not_periodic")])


def _ledger(case):
    return L.ledger_from_raw(case["roster"], case["filers"], case["filings"], case["transactions"], case["codes"])


def test_ledger_rows(case):
    rows = _ledger(case).collect()
    assert len(rows) == 11
    padded = sorted(r.filing_id for r in rows if r.tran_id is None)
    assert padded == ["C", "E", "I"]
    assert all(r.filer_name == "Pat Doe" for r in rows)


def test_contributions(case):
    rows = L.contributions(_ledger(case), case["deadlines"], AS_OF).collect()
    assert sorted((r.filing_id, r.tran_id) for r in rows) == sorted(
        [("B", "t1"), ("B", "t3"), ("G", "t10"), ("I", None)], key=str)
    assert sum(r.amount for r in rows if r.amount is not None) == Decimal("1125.00")


def test_expenditures(case):
    rows = L.expenditures(_ledger(case)).collect()
    assert sorted(r.tran_id for r in rows) == ["t7", "t8", "t8"]
    assert sum(r.amount for r in rows) == Decimal("110.00")
    assert sorted(r.expenditure_type for r in rows if r.tran_id == "t8") == [
        "independent expenditure", "independent spending "]


def test_no_deadline_keeps_every_late_filing(case):
    rows = L.late_contributions(_ledger(case), case["deadlines"], D(2024, 1, 1)).collect()
    assert sorted(r.filing_id for r in rows) == ["G", "H", "I"]


def test_skip_list_leaves_out_filings(case):
    from civicledger.config import Settings
    settings = Settings(skip_filings=("D",))
    rows = L.ledger_from_raw(case["roster"], case["filers"], case["filings"], case["transactions"], case["codes"],
                             settings).collect()
    assert [r.tran_id for r in rows if r.filing_id == "D"] == [None]
