"""The ledger and the two published tables built from it.

The ledger starts from every roster row and left-joins filers on the state
id, their filings, the reconciled transaction lines of each filing and the
expenditure type of each line. Roster rows without filers, and filings
without lines, survive as null-padded rows.

Join order keeps the transaction table last and the lookups small: the
roster, filer and filing side is tiny next to the lines, and the code table
is joined to the lines first, where Spark broadcasts it from its file size.
The join of committee filings to lines never has to shuffle the lines when
the committee side is small (see :func:`build_ledger`); when it is not,
adaptive execution sort-merges on the filing id and splits a hot filing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger import functions as X
from civicledger.config import DEFAULT, Settings
from civicledger.operators.flatten import conform_roster, flatten_filers, flatten_filings, transaction_columns
from civicledger.operators.lookups import code_types, last_filing_deadline, skip_listed_filings
from civicledger.operators.reconcile import filings_with_lines, owned_runs, reconcile_transactions
from civicledger.schemas import CONTRIBUTION_COLUMNS, EXPENDITURE_COLUMNS, LEDGER_COLUMNS


def build_ledger(roster: DataFrame, filers: DataFrame, filings: DataFrame, reconciled: DataFrame,
                 expn_codes: DataFrame, settings: Settings = DEFAULT, with_lines: DataFrame | None = None,
                 more: tuple[str, ...] = ()) -> DataFrame:
    """31-column ledger from conformed roster rows and reconciled raw lines, with ``more`` columns of the lines.

    The left join of committee filings to lines is written as its two parts:
    an inner join, where the small committee side can be broadcast so the
    lines stream through without a shuffle, plus the committee rows whose
    filing has no line, found with an anti join against the distinct filing
    ids of the lines and padded with nulls. A caller that has those ids
    passes them as ``with_lines`` (one column).
    """
    lines = reconciled.select(*transaction_columns(settings), *more).join(code_types(expn_codes), "expn_code", "left")
    committees = (
        conform_roster(roster)
        .join(flatten_filers(filers, settings), "filer_id", "left")
        .join(flatten_filings(filings, settings).withColumnRenamed("form", "filing_form"), "filer_nid", "left")
    )
    matched = committees.join(lines, "filing_nid", "inner")
    with_lines = (reconciled.select("filingNid").distinct() if with_lines is None else with_lines).toDF("_with_lines")
    unmatched = committees.join(with_lines, F.col("filing_nid") == F.col("_with_lines"), "left_anti")
    padding = [F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in lines.columns if c != "filing_nid"]
    joined = matched.unionByName(unmatched.select(*committees.columns, *padding))
    return joined.withColumnRenamed("filing_nid", "filing_id").withColumn(
        "filer_name", X.display_name(F.col("jurisdiction"), F.col("filer_name"), F.col("filer_name_local"), settings)
    ).select(*LEDGER_COLUMNS, *more)


def roster_filings(roster: DataFrame, filers: DataFrame, filings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The raw filings of committees that a roster row names by state id."""
    listed = flatten_filers(filers, settings).join(roster.select(F.col("sos_id").alias("filer_id")), "filer_id", "left_semi")
    return filings.join(listed.select(F.col("filer_nid").alias("_listed")), F.col("filerMeta.filerId") == F.col("_listed"), "left_semi")


def ledger_lines(transactions: DataFrame) -> DataFrame:
    """Raw lines with only the part of their addresses that the ledger shows: the first one, without its coordinates.

    The lines are shuffled once on their way into the ledger; what it does not show need not travel.
    """
    first = F.get("addresses", F.lit(0))
    return transactions.withColumn("addresses", F.when(first.isNotNull(), F.array(first.dropFields("longitude", "latitude"))))


def ledger_from_raw(roster: DataFrame, filers: DataFrame, filings: DataFrame, transactions: DataFrame,
                    expn_codes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Leave out skip-listed filings, reconcile the roster committees' lines, then build the ledger.

    Days are owned within one filer, so other committees' filings are left out
    before ownership is worked out. Their dated lines then lie on no owned day and
    go where reconciliation joins them.
    """
    runs = owned_runs(roster_filings(roster, filers, filings, settings), settings)
    lines = skip_listed_filings(transactions, settings.skip_filings)
    reconciled = reconcile_transactions(ledger_lines(lines), filings, settings, runs)
    return build_ledger(roster, filers, filings, reconciled, expn_codes, settings, filings_with_lines(lines, runs, settings))


def is_regular_contribution(settings: Settings = DEFAULT) -> Column:
    """Schedule A or C line received before midnight of the committee's end date (if any)."""
    return F.col("form").isin(*settings.contribution_forms) & (
        F.col("end_date").isNull() | (F.col("receipt_date") < X.midnight(F.col("end_date"))))


def is_late_contribution(cutoff: Column, settings: Settings = DEFAULT) -> Column:
    """Row of a late-contribution filing dated on or after the cutoff (every such row without one)."""
    return (F.col("filing_form") == settings.late_filing_form) & (
        cutoff.isNull() | (F.col("filing_date") >= X.midnight(cutoff)))


def regular_contributions(ledger: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return ledger.where(is_regular_contribution(settings)).select(*CONTRIBUTION_COLUMNS)


def late_contributions(ledger: DataFrame, deadlines: DataFrame, as_of: date,
                       settings: Settings = DEFAULT) -> DataFrame:
    cutoff = last_filing_deadline(deadlines, as_of)
    return ledger.where(is_late_contribution(cutoff, settings)).select(*CONTRIBUTION_COLUMNS)


def contribution_copies(cutoff: Column, settings: Settings = DEFAULT) -> Column:
    """How many times a ledger row appears among the contributions: 0, 1, or 2 if regular and late."""
    regular = F.coalesce(is_regular_contribution(settings), F.lit(False)).cast("int")
    late = F.coalesce(is_late_contribution(cutoff, settings), F.lit(False)).cast("int")
    return regular + late


def contributions(ledger: DataFrame, deadlines: DataFrame, as_of: date, settings: Settings = DEFAULT,
                  more: tuple[str, ...] = ()) -> DataFrame:
    """Regular plus late contributions as one multiset, in the published column order, with ``more`` ledger columns.

    Both branches come from one pass over the ledger: a row is emitted once
    per branch it qualifies for, so a row that is both regular and late
    appears twice, as the union of the two lists would have it.
    """
    copies = contribution_copies(last_filing_deadline(deadlines, as_of), settings)
    return (
        ledger.withColumn("_copies", copies)
        .where(F.col("_copies") > 0)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies"))))
        .select(*CONTRIBUTION_COLUMNS, *more)
    )


def expenditures(ledger: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Schedule E lines with recipient columns, in the published column order."""
    return (
        ledger.where(F.col("form") == settings.expenditure_form)
        .withColumnsRenamed({
            "contributor_name": "recipient_name",
            "contributor_address": "recipient_address",
            "contributor_location": "recipient_location",
            "receipt_date": "expenditure_date",
        })
        .select(*EXPENDITURE_COLUMNS)
    )
