"""Money per line, not per published row: totals and audits that count every transaction line once.

The ledger repeats a line for every roster row of its committee and every
entry of its expenditure code. The reports here join totals of lines to one
row per filing instead, so nothing is counted twice and the lines are
aggregated before they are shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger import functions as X
from civicledger.config import DEFAULT, Settings
from civicledger.operators import ledger as L
from civicledger.operators.flatten import complete_transactions, conform_roster, flatten_filers, flatten_filings
from civicledger.operators.lookups import last_filing_deadline
from civicledger.operators.periods import day_owners, newer_cover, newness, periodic_filings, running_totals
from civicledger.operators.reconcile import mark_reconciled, owned_runs, reconcile_transactions, transaction_day
from civicledger.scratch import stored

MONEY = "decimal(28,2)"


def money(amount: Column) -> Column:
    return F.coalesce(F.sum(amount).cast(MONEY), F.lit(0).cast(MONEY))


def counted_lines(transactions: DataFrame, filings: DataFrame, forms: tuple[str, ...],
                  settings: Settings = DEFAULT) -> DataFrame:
    """Distinct lines of some schedules that count after amendments."""
    chosen = transactions.where(F.col("calTransactionType").isin(*forms))
    return reconcile_transactions(chosen, filings, settings).distinct()


def filing_committees(roster: DataFrame, filers: DataFrame, filings: DataFrame, *by: str,
                      settings: Settings = DEFAULT) -> DataFrame:
    """One row per filing (and ``by``) that a roster row reaches.

    ``end_date`` is the one that admits most lines: null if any roster row has
    none, else the latest.
    """
    end = F.when(F.count("end_date") == F.count(F.lit(1)), F.max("end_date"))
    return (
        conform_roster(roster)
        .join(flatten_filers(filers, settings), "filer_id")
        .join(flatten_filings(filings, settings).withColumnRenamed("form", "filing_form"), "filer_nid")
        .groupBy("filing_nid", *by)
        .agg(end.alias("end_date"), F.max("filing_form").alias("filing_form"), F.max("filing_date").alias("filing_date"))
    )


def _daily(lines: DataFrame, *more: str) -> DataFrame:
    """Number and amount of lines per filing, schedule and day."""
    day = X.midnight(transaction_day()).alias("receipt_date")
    return lines.groupBy(F.col("filingNid").alias("filing_nid"), F.col("calTransactionType").alias("form"), day, *more).agg(
        F.count(F.lit(1)).alias("lines"), money(F.col("calculatedAmount")).alias("amount"))


def committee_activity_summary(transactions: DataFrame, filings: DataFrame, filers: DataFrame, roster: DataFrame,
                               deadlines: DataFrame, as_of: date, settings: Settings = DEFAULT) -> DataFrame:
    """Per committee and election year: contributions received, money spent and the difference.

    A line counts once, however often its committee or its expenditure code is
    listed and its record is repeated. Contributions are the lines that the
    published contributions hold.
    """
    committees = filing_committees(roster, filers, filings, "filer_id", "election_year", settings=settings)
    lines = _daily(reconcile_transactions(transactions, filings, settings).distinct())
    received = L.contribution_copies(last_filing_deadline(deadlines, as_of), settings) > 0
    spent = F.coalesce(F.col("form") == settings.expenditure_form, F.lit(False))
    marked = lines.join(committees, "filing_nid").withColumns({"_received": received, "_spent": spent})
    zero = F.lit(0)
    totals = marked.where("_received or _spent").groupBy("filer_id", "election_year").agg(
        F.sum(F.when(F.col("_received"), F.col("lines")).otherwise(zero)).alias("contributions"),
        money(F.when(F.col("_received"), F.col("amount"))).alias("received"),
        F.sum(F.when(F.col("_spent"), F.col("lines")).otherwise(zero)).alias("payments"),
        money(F.when(F.col("_spent"), F.col("amount"))).alias("spent"))
    return totals.withColumn("net", (F.col("received") - F.col("spent")).cast(MONEY))


def publication_audit(transactions: DataFrame, filings: DataFrame, filers: DataFrame, roster: DataFrame,
                      deadlines: DataFrame, as_of: date, settings: Settings = DEFAULT) -> DataFrame:
    """What became of every raw line, as lines and money per outcome and schedule.

    ``no_record``: it has no transaction record; ``replaced``: another filing
    counts for its day; ``no_filing``: its filing is unknown; ``off_roster``: no
    roster row reaches its filing; ``contribution`` and ``expenditure``: it is
    published there; ``not_selected``: neither table takes it.
    """
    marked = mark_reconciled(transactions, owned_runs(filings, settings), settings)
    lines = _daily(marked.withColumn("kept", F.col("_kept")), "kept")
    known = filings.select(F.col("filingNid").alias("filing_nid"), F.lit(True).alias("_known")).distinct()
    committees = filing_committees(roster, filers, filings, settings=settings).withColumn("_listed", F.lit(True))
    published = L.contribution_copies(last_filing_deadline(deadlines, as_of), settings) > 0
    outcome = (
        F.when(~F.col("kept"), "replaced")
        .when(F.col("_known").isNull(), "no_filing")
        .when(F.col("_listed").isNull(), "off_roster")
        .when(published, "contribution")
        .when(F.col("form") == settings.expenditure_form, "expenditure")
        .otherwise("not_selected")
    )
    recorded = lines.join(known.join(committees, "filing_nid", "left"), "filing_nid", "left").select(
        outcome.alias("outcome"), "form", "lines", "amount")
    unrecorded = transactions.where(F.col("transaction").isNull()).select(
        F.lit("no_record").alias("outcome"), F.col("calTransactionType").alias("form"), F.lit(1).cast("long").alias("lines"),
        F.col("calculatedAmount").cast(MONEY).alias("amount"))
    return recorded.union(unrecorded).groupBy("outcome", "form").agg(
        F.sum("lines").alias("lines"), money(F.col("amount")).alias("amount"))


def table_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs: ``change`` (``added`` or ``withdrawn``), ``copies`` and the row."""
    columns = earlier.columns
    both = earlier.withColumn("_n", F.lit(-1)).union(later.select(*columns).withColumn("_n", F.lit(1)))
    changed = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    return changed.select(F.when(F.col("_n") > 0, "added").otherwise("withdrawn").alias("change"),
                          F.abs("_n").alias("copies"), *columns)


def known_before(transactions: DataFrame, filings: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    """The lines and filings that had been filed before a day."""
    filed = filings.where(X.day_as_written(F.col("calculatedDate")) < F.lit(day))
    return transactions.join(filed.select("filingNid"), "filingNid", "left_semi").select(*transactions.columns), filed


def contest_fundraising(transactions: DataFrame, filings: DataFrame, filers: DataFrame, roster: DataFrame,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Money raised and spent by each candidate of a contest, with share and rank within the contest."""
    candidates = roster.where(F.col("type") == settings.candidate_committee_type).select(
        "election_year", F.lower(X.strip(F.col("contest"))).alias("office"), X.strip(F.col("candidate")).alias("candidate"),
        F.col("sos_id").alias("filer_id")).where("office != '' and candidate != ''").distinct()
    form, amount = F.col("calTransactionType"), F.col("calculatedAmount")
    totals = counted_lines(transactions, filings, (*settings.contribution_forms, settings.expenditure_form), settings).groupBy(
        F.col("filerNid").alias("filer_nid")).agg(
            F.sum(F.when(form != settings.expenditure_form, amount)).alias("_raised"),
            F.sum(F.when(form == settings.expenditure_form, amount)).alias("_spent"))
    committees = flatten_filers(filers, settings).join(totals, "filer_nid")
    sums = candidates.join(committees, "filer_id", "left").groupBy("election_year", "office", "candidate").agg(
        money(F.col("_raised")).alias("raised"), money(F.col("_spent")).alias("spent"))
    contest = Window.partitionBy("election_year", "office")
    total = F.sum("raised").over(contest)
    return sums.withColumns({
        "share": F.when(total != 0, F.col("raised").cast("double") / total.cast("double")),
        "rank": F.rank().over(contest.orderBy(F.desc("raised"))),
    })


def filing_elections(filings: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Each ``filingNid`` with its ``election_date``: the first election on or after the day it was filed."""
    # One entry per distinct election day, so the calendar stays small whatever the number of filings.
    calendar = deadlines.agg(F.array_sort(F.collect_set("election_date"))).scalar()
    filed = filings.groupBy("filingNid").agg(F.max(X.day_as_written(F.col("calculatedDate"))).alias("_filed")).withColumn(
        "_calendar", calendar)
    return filed.select("filingNid", F.get(F.filter("_calendar", lambda day: day >= F.col("_filed")), F.lit(0))
                        .alias("election_date"))


def election_cycle_totals(transactions: DataFrame, filings: DataFrame, deadlines: DataFrame,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Contributions per committee and election, the first one on or after the day its report was filed."""
    per_filing = counted_lines(transactions, filings, settings.contribution_forms, settings).groupBy("filerNid", "filingNid").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("calculatedAmount").alias("_amount"))
    return per_filing.join(filing_elections(filings, deadlines), "filingNid", "left").groupBy(F.col("filerNid").alias("filer_nid"), "election_date").agg(
        F.count(F.lit(1)).alias("filings"), F.sum("_lines").alias("contributions"),
        money(F.col("_amount")).alias("total_amount")).select(
            "filer_nid", "election_date", F.year("election_date").alias("election_year"), "filings", "contributions",
            "total_amount")


def late_contribution_follow_up(transactions: DataFrame, filings: DataFrame, late_form: str = "F497P1",
                                settings: Settings = DEFAULT) -> DataFrame:
    """Whether each contribution reported late is on a periodic report, too.

    ``confirmed``: a line with its committee, day, amount and name counts there;
    ``missing``: a periodic report covers the day without it; ``pending``: none
    covers the day yet.
    """
    runs = owned_runs(filings, settings)
    name = F.lower(X.strip(F.col("allNames")))
    periodic = reconcile_transactions(transactions.where(F.col("calTransactionType").isin(*settings.contribution_forms)),
                                      filings, settings, runs)
    keys = ["_filer", "_day", "_amount", "_name"]
    seen = periodic.select(F.col("filerNid").alias("_filer"), transaction_day().alias("_day"),
                           F.col("calculatedAmount").alias("_amount"), name.alias("_name")).distinct()
    late = transactions.where(F.col("calTransactionType") == late_form).distinct().select(
        "*", F.col("filerNid").alias("_filer"), transaction_day().alias("_day"), F.col("calculatedAmount").alias("_amount"),
        name.alias("_name")).where("_day is not null")
    covered = day_owners(runs, late.select(F.col("_filer").alias("filer_nid"), F.col("_day").alias("day"))).select(
        F.col("filer_nid").alias("_filer"), F.col("day").alias("_day"), F.lit(True).alias("_covered"))
    found = late.join(seen.withColumn("_seen", F.lit(True)), keys, "left").join(covered, ["_filer", "_day"], "left")
    status = F.when(F.col("_seen"), "confirmed").when(F.col("_covered"), "missing").otherwise("pending")
    return found.select(F.col("filerNid").alias("filer_nid"), F.col("filingNid").alias("filing_nid"),
                        F.col("transaction.tranId").alias("tran_id"), F.col("allNames").alias("contributor_name"),
                        F.col("calculatedAmount").alias("amount"), F.col("_day").alias("tran_day"), status.alias("status"))


def reported_total_history(transactions: DataFrame, filings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each committee's contribution total as it stood after every periodic report.

    A dated line counts from its own filing until a newer filing covers its
    day, so each filing adds its lines and takes away those it replaces; the
    totals are running sums of these changes.
    """
    periods = periodic_filings(filings, settings).where(F.col("filer_nid").isNotNull())
    lines = complete_transactions(transactions).where(F.col("calTransactionType").isin(*settings.contribution_forms)).distinct()
    exempt = F.col("transaction.recType").eqNullSafe(settings.late_record_type)
    daily = lines.groupBy(F.col("filingNid").alias("filing_nid"), F.when(~exempt, transaction_day()).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), money(F.col("calculatedAmount")).alias("amount"))
    dated = daily.join(periods.select("filing_nid", "from_date", "thru_date"), "filing_nid").where(
        F.col("day").between(F.col("from_date"), F.col("thru_date")))
    replaced = newer_cover(periods, dated, newness()).select("filing_nid", "day", F.col("replaced_by.filing").alias("next"))
    dated = dated.join(replaced, ["filing_nid", "day"])
    own_and_next = F.inline(F.array(
        F.struct("filing_nid", "lines", "amount"),
        F.struct(F.col("next").alias("filing_nid"), (-F.col("lines")).alias("lines"), (-F.col("amount")).alias("amount"))))
    changes = (
        daily.where("day is null").select("filing_nid", "lines", "amount")
        .union(dated.select(own_and_next).where("filing_nid is not null"))
        .groupBy("filing_nid").agg(F.sum("lines").alias("_lines"), money(F.col("amount")).alias("_amount"))
    )
    change = F.coalesce("_amount", F.lit(0).cast(MONEY))
    changed = periods.join(changes, "filing_nid", "left").select(
        "filer_nid", "filing_nid", "filed_at", newness().alias("_key"), change.alias("change"),
        F.coalesce("_lines", F.lit(0).cast("long")).alias("lines"), change.alias("total_amount"))
    # Running totals read the changes twice; one row per report is cheap to keep.
    changed, _ = stored(changed, "report-changes")
    filed_on = F.coalesce(F.unix_date(F.to_date("filed_at")), F.lit(-2**31))
    return running_totals(changed, "filer_nid", filed_on, [F.col("_key")], ["lines", "total_amount"]).select(
        "filer_nid", "filing_nid", "filed_at", "lines", "total_amount", "change")
