"""Small raw records for tests, in the declared schemas. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from civicledger import schemas


def filing(nid, filer, form, start=None, end=None, filed=None, seq=0, amendment="Original", name="Committee"):
    instant = None if filed is None else f"{filed}T10:00:00-07:00"
    return (nid, filed, (f"FPPC{form}",), (filer, name, {"RegType1": "RCP"}),
            (amendment, seq, start, end, filed, instant))


def line(filing_nid, filer, tran_id, day, form, code=None, amount=None, rec_type="RCPT", entity="IND",
         addresses=None):
    amt = None if amount is None else Decimal(amount).quantize(Decimal("0.01"))
    return (filing_nid, filer, f"Name {tran_id}", amt, form,
            (tran_id, entity, day, code, None, rec_type), addresses or [])


def roster_row(sos_id, candidate="Pat Doe", committee="Doe for Council", end=None, year=2024,
               kind="Candidate or Officeholder", contest="City Council District 1"):
    return (committee, "N", sos_id, kind, "L1", year, candidate, contest, "N", "N",
            dt.date(2024, 1, 1), end, "", "Qualified")


def frames(spark, filings=(), lines=(), filers=(), roster=(), codes=(), deadlines=()):
    return {
        "filings": spark.createDataFrame(list(filings), schemas.FILINGS),
        "transactions": spark.createDataFrame(list(lines), schemas.TRANSACTIONS),
        "filers": spark.createDataFrame(list(filers), schemas.FILERS),
        "roster": spark.createDataFrame(list(roster), schemas.ROSTER),
        "codes": spark.createDataFrame(list(codes), schemas.EXPN_CODES),
        "deadlines": spark.createDataFrame(list(deadlines), schemas.DEADLINES),
    }
