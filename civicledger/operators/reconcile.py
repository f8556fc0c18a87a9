"""Drop transaction lines that amended or overlapping reports would count twice.

A dated line counts only on the filing that owns its day. Undated lines and
late-report lines (``recType`` S497) are exempt. A filing that is not
periodic owns nothing.

The only join touching the (large) transaction table is an equi-join on the
filing id with a range condition. Owned runs of one filing never overlap, so
a line matches at most one run and rows never multiply. Runs are
filing-sized: adaptive execution broadcasts them once their real size is
known, and otherwise sort-merges, splitting a hot filing's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger import functions as X
from civicledger.config import DEFAULT, Settings
from civicledger.operators.flatten import complete_transactions
from civicledger.operators.periods import day_owners, period_ownership, periodic_filings

RAW_TRANSACTION_COLUMNS = ("filingNid", "filerNid", "allNames", "calculatedAmount", "calTransactionType",
                           "transaction", "addresses")


def transaction_day():
    """The day a line is dated, as written; null when undated or invalid."""
    return X.day_as_written(F.col("transaction.tranDate"))


def owned_runs(filings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Owned day runs ``filer_nid, filing_nid, lo, hi`` of the raw filings."""
    return period_ownership(periodic_filings(filings, settings))


def mark_reconciled(transactions: DataFrame, runs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lines with a transaction record, each with ``_day`` and ``_kept``."""
    lines = complete_transactions(transactions).withColumns({
        "_day": transaction_day(), "_late": F.col("transaction.recType").eqNullSafe(settings.late_record_type)})
    return _mark_kept(lines, runs).drop("_late")


def _mark_kept(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``_kept`` to rows with ``filingNid``, ``_day`` and ``_late``."""
    r = runs.select(F.col("filing_nid").alias("_run_filing"), F.col("lo").alias("_run_lo"),
                    F.col("hi").alias("_run_hi"))
    joined = lines.join(
        r,
        (F.col("filingNid") == F.col("_run_filing")) & F.col("_day").between(F.col("_run_lo"), F.col("_run_hi")),
        "left",
    )
    exempt = F.col("_day").isNull() | F.col("_late")
    return joined.withColumn("_kept", exempt | F.col("_run_filing").isNotNull()).drop(
        "_run_filing", "_run_lo", "_run_hi")


def reconcile_transactions(transactions: DataFrame, filings: DataFrame, settings: Settings = DEFAULT,
                           runs: DataFrame | None = None) -> DataFrame:
    """Raw lines that count after amendments, all seven columns unchanged, repeats kept."""
    runs = owned_runs(filings, settings) if runs is None else runs
    return mark_reconciled(transactions, runs, settings).where("_kept").select(*RAW_TRANSACTION_COLUMNS)


def filings_with_lines(transactions: DataFrame, runs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct ids of filings with a line that counts, from each filing's distinct days."""
    late = F.col("transaction.recType").eqNullSafe(settings.late_record_type)
    days = complete_transactions(transactions).select("filingNid", transaction_day().alias("_day"), late.alias("_late")).distinct()
    return _mark_kept(days, runs).where("_kept").select("filingNid").distinct()


def dropped_by_reconciliation(transactions: DataFrame, filings: DataFrame,
                              settings: Settings = DEFAULT) -> DataFrame:
    """Every removed line with the filing that owns its day and the reason for removal.

    ``not_periodic``: the line's filing has no period; ``superseded``: another
    filing of the line's filer owns the day; else ``outside_period``.
    """
    periods = periodic_filings(filings, settings)
    runs = period_ownership(periods)
    dropped = mark_reconciled(transactions, runs, settings).where(~F.col("_kept"))
    periodic_ids = periods.select(F.col("filing_nid").alias("_periodic")).distinct()
    # A day has one owner, so looking days up costs one match per line however many runs the filer has.
    owners = day_owners(runs, dropped.select(F.col("filerNid").alias("filer_nid"), F.col("_day").alias("day"))).select(
        F.col("filer_nid").alias("_owner_filer"), F.col("day").alias("_owner_day"), "owner_filing_nid")
    with_info = (
        dropped.join(periodic_ids, F.col("filingNid") == F.col("_periodic"), "left")
        .join(owners, (F.col("filerNid") == F.col("_owner_filer")) & (F.col("_day") == F.col("_owner_day")), "left")
    )
    reason = (
        F.when(F.col("_periodic").isNull(), F.lit("not_periodic"))
        .when(F.col("owner_filing_nid").isNotNull(), F.lit("superseded"))
        .otherwise(F.lit("outside_period"))
    )
    return with_info.select(
        F.col("filingNid").alias("filing_nid"),
        F.col("filerNid").alias("filer_nid"),
        F.col("transaction.tranId").alias("tran_id"),
        F.col("_day").alias("tran_day"),
        F.col("calculatedAmount").alias("amount"),
        F.col("owner_filing_nid"),
        reason.alias("reason"),
    )


def reconciliation_impact(transactions: DataFrame, filings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per filer: lines and amounts kept versus dropped by reconciliation."""
    marked = mark_reconciled(transactions, owned_runs(filings, settings), settings)
    amount = F.col("calculatedAmount")
    zero = F.lit(0).cast("decimal(28,2)")
    return marked.groupBy(F.col("filerNid").alias("filer_nid")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_kept")).alias("kept_lines"),
        F.count_if(~F.col("_kept")).alias("dropped_lines"),
        F.coalesce(F.sum(F.when(F.col("_kept"), amount)).cast("decimal(28,2)"), zero).alias("kept_amount"),
        F.coalesce(F.sum(F.when(~F.col("_kept"), amount)).cast("decimal(28,2)"), zero).alias("dropped_amount"),
    )
