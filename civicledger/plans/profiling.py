"""Jobs that profile the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicledger.operators import profile as PR
from civicledger.sources.tables import Tables


def distinct_transaction_forms(spark: SparkSession, root: str) -> DataFrame:
    return PR.distinct_transaction_forms(Tables(spark, root).transactions())


def distinct_expenditure_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return PR.distinct_expenditure_descriptions(Tables(spark, root).transactions())


def schedule_counts(spark: SparkSession, root: str) -> DataFrame:
    return PR.schedule_counts(Tables(spark, root).transactions())


def transactions_per_filing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return PR.transactions_per_filing(t.filings(), t.transactions())


def first_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return PR.first_match(t.filings(), t.transactions(), t.filers())


def duplicate_transaction_rows(spark: SparkSession, root: str) -> DataFrame:
    return PR.duplicate_transaction_rows(Tables(spark, root).transactions())


def amended_amount_changes(spark: SparkSession, root: str) -> DataFrame:
    return PR.amended_amount_changes(Tables(spark, root).transactions())
