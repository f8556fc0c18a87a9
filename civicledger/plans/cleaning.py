"""Jobs that flatten raw records and apply the cleaning expressions to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger import functions as X
from civicledger.operators import flatten as FL
from civicledger.operators import lookups as LK
from civicledger.operators import matching as M
from civicledger.sources.tables import Tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return FL.complete_transactions(Tables(spark, root).transactions())


def flatten_filings(spark: SparkSession, root: str) -> DataFrame:
    return FL.flatten_filings(Tables(spark, root).filings())


def flatten_transactions(spark: SparkSession, root: str) -> DataFrame:
    return FL.flatten_transactions(Tables(spark, root).transactions())


def flatten_filers(spark: SparkSession, root: str) -> DataFrame:
    return FL.flatten_filers(Tables(spark, root).filers())


def conform_roster(spark: SparkSession, root: str) -> DataFrame:
    return FL.conform_roster(Tables(spark, root).roster())


def conform_v1_filings(spark: SparkSession, root: str) -> DataFrame:
    return FL.conform_v1_filings(Tables(spark, root).v1_filings())


def form_number(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).filings().select(
        F.col("filingNid").alias("filing_nid"), X.form_number(F.col("specificationRef.name")).alias("form"))


def canonical_city(spark: SparkSession, root: str) -> DataFrame:
    raw = X.first_address(F.col("addresses"))["city"]
    return _lines(spark, root).select(F.col("transaction.tranId").alias("tran_id"), raw.alias("raw_city"),
                                      X.canonical_city(raw).alias("city"))


def format_address(spark: SparkSession, root: str) -> DataFrame:
    a = X.address_fields(F.col("addresses"))
    return _lines(spark, root).select(F.col("transaction.tranId").alias("tran_id"),
                                      *[a[c].alias(c) for c in ("contributor_address", "city", "state", "zip_code")])


def contributor_region(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root).select(F.col("transaction.tranId").alias("tran_id"),
                                      X.contributor_region(F.col("addresses")).alias("contributor_region"))


def contributor_type(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root).select(F.col("transaction.tranId").alias("tran_id"),
                                      X.contributor_type(F.col("transaction.entityCd")).alias("contributor_type"))


def contributor_category(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root).select(
        F.col("transaction.tranId").alias("tran_id"),
        X.contributor_category(F.col("transaction.entityCd")).alias("contributor_category"))


def address_point(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root).select(F.col("transaction.tranId").alias("tran_id"),
                                      X.address_point(F.col("addresses")).alias("location"))


def parse_transaction_dates(spark: SparkSession, root: str) -> DataFrame:
    day = X.day_as_written(F.col("transaction.tranDate"))
    return _lines(spark, root).select(F.col("transaction.tranId").alias("tran_id"),
                                      F.col("transaction.tranDate").alias("raw"), day.alias("tran_day"),
                                      X.midnight(day).alias("receipt_date"))


def office_jurisdiction(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).roster().select("sos_id", "contest",
                                               X.office_jurisdiction(F.col("contest")).alias("office_jurisdiction"))


def filer_display_name(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).roster().select(
        "sos_id", "type", X.display_name(F.col("type"), F.col("candidate"), F.col("filer_name")).alias("filer_name"))


def skip_listed_filings(spark: SparkSession, root: str, skip: tuple[str, ...] = ()) -> DataFrame:
    return LK.skip_listed_filings(Tables(spark, root).transactions(), skip)


def filings_of_form(spark: SparkSession, root: str, form: str = "FPPC460") -> DataFrame:
    return LK.filings_of_form(Tables(spark, root).filings(), form)


def expenditure_types(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return LK.expenditure_types(t.transactions(), t.expn_codes())


def last_filing_deadline(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    from civicledger.config import DEFAULT_AS_OF
    return LK.last_filing_deadline_row(Tables(spark, root).deadlines(), as_of or DEFAULT_AS_OF)


def roster_unmatched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return LK.roster_unmatched(t.roster(), t.filers())


def filers_off_roster(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return LK.filers_off_roster(t.filers(), t.filings(), t.roster())


def filers_with_filings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return LK.filers_with_filings(t.filers(), t.filings())


def city_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Cities as written, with the spelling each stands for."""
    return M.city_spellings(Tables(spark, root).transactions())


def roster_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Committees that roster rows without a matching state id may mean."""
    t = Tables(spark, root)
    return M.roster_repairs(t.roster(), t.filers(), t.filings())
