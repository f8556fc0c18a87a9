"""Jobs that build the ledger and the published contribution and expenditure tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civicledger.config import DEFAULT_AS_OF
from civicledger.operators import ledger as L
from civicledger.operators import reports as Q
from civicledger.scratch import BRIEF_SHUFFLES, more_partitions, settings
from civicledger.session import scratch_path
from civicledger.sinks.files import write_csv
from civicledger.sinks.publish import publish_keeping_previous
from civicledger.sources.files import read_typed_csv
from civicledger.sources.tables import Tables


def ledger(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.ledger_from_raw(t.roster(), t.filers(), t.filings(), t.transactions(), t.expn_codes())


def contributions(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Regular schedule A and C receipts plus late contributions since the last deadline."""
    return L.contributions(ledger(spark, root), Tables(spark, root).deadlines(), as_of)


def expenditures(spark: SparkSession, root: str) -> DataFrame:
    """Schedule E payments with recipient fields and a readable type."""
    return L.expenditures(ledger(spark, root))


def _published(table: DataFrame, name: str, root: str, out: str | None) -> DataFrame:
    """Publish ``table`` as ``name``, keeping the previous version, and read it back."""
    spark = table.sparkSession
    path = f"{out or scratch_path(spark, 'published')}/{name}"
    lines = Tables(spark, root).stored_bytes("v2_transactions")
    with settings(spark, BRIEF_SHUFFLES | more_partitions(spark, lines)):
        publish_keeping_previous(table, path, write_csv)
    return read_typed_csv(spark, path, table.schema, date_format="yyyy-MM-dd")


def build_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish every roster committee joined to its filers, filings, reconciled lines and expenditure types."""
    return _published(ledger(spark, root), "ledger", root, out)


def build_contributions(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                        out: str | None = None) -> DataFrame:
    """Publish the contributions table, with a header, and return what was written."""
    return _published(contributions(spark, root, as_of), "contributions", root, out)


def build_expenditures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the expenditures table, with a header, and return what was written."""
    return _published(expenditures(spark, root), "expenditures", root, out)


def regular_contributions(spark: SparkSession, root: str) -> DataFrame:
    return L.regular_contributions(ledger(spark, root))


def late_contributions(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return L.late_contributions(ledger(spark, root), Tables(spark, root).deadlines(), as_of)


def committee_contribution_totals(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Q.committee_contribution_totals(contributions(spark, root, as_of))


def contributions_by_category(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Q.contributions_by_category(contributions(spark, root, as_of))


def contributions_by_region(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Q.contributions_by_region(contributions(spark, root, as_of))


def top_contributors(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return Q.top_contributors(contributions(spark, root, as_of), k)


def top_payees(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return Q.top_payees(expenditures(spark, root), k)


def expenditures_by_type(spark: SparkSession, root: str) -> DataFrame:
    return Q.expenditures_by_type(expenditures(spark, root))


def daily_contribution_series(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Q.daily_contribution_series(contributions(spark, root, as_of))


def contributors_across_committees(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Q.contributors_across_committees(contributions(spark, root, as_of))


def approx_distinct_contributors(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Q.approx_distinct_contributors(contributions(spark, root, as_of))


def approx_amount_quantiles(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Q.approx_amount_quantiles(contributions(spark, root, as_of))


def preview_contributions(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    return Q.preview_contributions(contributions(spark, root, as_of), n)
