"""Lookups against code tables, the deadline calendar, the roster and filers.

Lookup tables are joined without a broadcast hint: Spark broadcasts a side
when its file statistics (or, with adaptive execution, its measured shuffle
size) are under the broadcast threshold, and sort-merges otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.config import DEFAULT, Settings
from civicledger.operators.flatten import complete_transactions


def code_types(expn_codes: DataFrame) -> DataFrame:
    """Code table as ``expn_code, expenditure_type``; a code listed twice gives two rows."""
    return expn_codes.select("expn_code", F.col("description").alias("expenditure_type"))


def expenditure_types(transactions: DataFrame, expn_codes: DataFrame) -> DataFrame:
    """Every line with a transaction record joined to its expenditure type(s)."""
    lines = complete_transactions(transactions).select(
        F.col("transaction.tranId").alias("tran_id"), F.col("filingNid").alias("filing_nid"),
        F.col("transaction.tranCode").alias("expn_code"))
    return lines.join(code_types(expn_codes), "expn_code", "left").select(
        "tran_id", "filing_nid", "expn_code", "expenditure_type")


def last_filing_deadline(deadlines: DataFrame, as_of: date) -> Column:
    """Scalar: the latest filing deadline strictly before ``as_of``; null if none."""
    return deadlines.where(F.col("filing_deadline") < F.lit(as_of)).agg(F.max("filing_deadline")).scalar()


def last_filing_deadline_row(deadlines: DataFrame, as_of: date) -> DataFrame:
    """One row holding ``cutoff``."""
    return deadlines.where(F.col("filing_deadline") < F.lit(as_of)).agg(F.max("filing_deadline").alias("cutoff"))


def registered_state_ids(filers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct non-null state ids of filers."""
    sos = F.try_element_at(F.col("registrations"), F.lit(settings.sos_registration_key))
    return filers.select(sos.alias("_sos")).where(F.col("_sos").isNotNull()).distinct()


def roster_unmatched(roster: DataFrame, filers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Roster rows whose ``sos_id`` equals no filer's state id (exact text)."""
    return roster.join(registered_state_ids(filers, settings), F.col("sos_id") == F.col("_sos"), "left_anti").select(
        "sos_id", "filer_name", "candidate", "election_year")


def filers_with_filings(filers: DataFrame, filings: DataFrame) -> DataFrame:
    """Filers with at least one filing, each once per input occurrence."""
    filing_filers = filings.select(F.col("filerMeta.filerId").alias("_filer"))
    return filers.join(filing_filers, F.col("filerNid") == F.col("_filer"), "left_semi")


def filers_off_roster(filers: DataFrame, filings: DataFrame, roster: DataFrame,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Filers that file reports but whose state id is missing or on no roster row."""
    counts = filings.groupBy(F.col("filerMeta.filerId").alias("_filer")).agg(
        F.count_distinct("filingNid").alias("filings"))
    sos = F.try_element_at(F.col("registrations"), F.lit(settings.sos_registration_key))
    roster_ids = roster.select(F.col("sos_id").alias("_roster_sos")).where(F.col("_roster_sos").isNotNull()).distinct()
    return (
        filers.join(counts, F.col("filerNid") == F.col("_filer"), "inner")
        .withColumn("sos_id", sos)
        .join(roster_ids, F.col("sos_id") == F.col("_roster_sos"), "left_anti")
        .select(F.col("filerNid").alias("filer_nid"), "sos_id", "filings")
    )


def skip_listed_filings(transactions: DataFrame, skip: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Lines of filings not on the skip list; a null filing id is kept."""
    if not skip:
        return transactions
    return transactions.where(F.col("filingNid").isNull() | ~F.col("filingNid").isin(*skip))


def filings_of_form(filings: DataFrame, form: str) -> DataFrame:
    """Filings of one form; on Parquet the predicate is pushed into the scan."""
    return filings.where(F.col("specificationRef.name") == form)
