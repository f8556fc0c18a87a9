"""Flatten raw nested records into the clean tables the outputs are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger import functions as X
from civicledger.config import DEFAULT, Settings


def complete_transactions(transactions: DataFrame) -> DataFrame:
    """Raw transaction rows that carry a transaction record."""
    return transactions.where(F.col("transaction").isNotNull())


def incomplete_transactions(transactions: DataFrame) -> DataFrame:
    """Raw transaction rows without a transaction record, which no output can use."""
    return transactions.where(F.col("transaction").isNull()).select(
        "filingNid", "filerNid", "allNames", "calculatedAmount", "calTransactionType")


def flatten_filings(filings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per raw filing record (copies kept): filer, filing, date, form number, committee."""
    return filings.select(
        F.col("filerMeta.filerId").alias("filer_nid"),
        F.col("filingNid").alias("filing_nid"),
        X.midnight(X.day_as_written(F.col("calculatedDate"))).alias("filing_date"),
        X.form_number(F.col("specificationRef.name"), settings.form_prefix).alias("form"),
        F.col("filerMeta.commonName").alias("committee_name"),
    )


def transaction_columns(settings: Settings = DEFAULT) -> list:
    """The 17 clean transaction columns as expressions over a raw row."""
    t = F.col("transaction")
    addr = X.address_fields(F.col("addresses"), settings)
    return [
        t["tranId"].alias("tran_id"),
        F.col("filingNid").alias("filing_nid"),
        F.col("allNames").alias("contributor_name"),
        X.contributor_type(t["entityCd"], settings).alias("contributor_type"),
        X.contributor_category(t["entityCd"], settings).alias("contributor_category"),
        addr["contributor_address"].alias("contributor_address"),
        addr["city"].alias("city"),
        addr["state"].alias("state"),
        addr["zip_code"].alias("zip_code"),
        X.contributor_region(F.col("addresses"), settings).alias("contributor_region"),
        F.lit(None).cast("string").alias("contributor_location"),
        F.col("calculatedAmount").alias("amount"),
        X.midnight(X.day_as_written(t["tranDate"])).alias("receipt_date"),
        t["tranCode"].alias("expn_code"),
        F.coalesce(t["tranDscr"], F.lit("")).alias("expenditure_description"),
        F.col("calTransactionType").alias("form"),
        F.lit(None).cast("string").alias("party"),
    ]


def flatten_transactions(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """17 clean columns per raw line with a transaction record (repeats kept)."""
    return complete_transactions(transactions).select(*transaction_columns(settings))


def flatten_filers(filers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Filer to state registration id; filers without one are dropped ('' is kept)."""
    sos = F.try_element_at(F.col("registrations"), F.lit(settings.sos_registration_key))
    return filers.select(F.col("filerNid").alias("filer_nid"), sos.alias("filer_id")).where(
        F.col("filer_id").isNotNull())


def conform_roster(roster: DataFrame) -> DataFrame:
    """Roster columns under the names the outputs use; no value is trimmed or corrected."""
    return roster.select(
        F.col("local_agency_id"),
        F.col("sos_id").alias("filer_id"),
        F.col("election_year"),
        F.col("candidate").alias("filer_name"),
        F.col("filer_name").alias("filer_name_local"),
        F.col("type").alias("jurisdiction"),
        F.col("contest").alias("office"),
        F.col("start").alias("start_date"),
        F.col("end").alias("end_date"),
    )


def conform_v1_filings(v1_filings: DataFrame) -> DataFrame:
    """v1 filings with ``filingDate`` parsed from text with offset into a UTC instant."""
    return v1_filings.withColumn("filingDate", X.instant(F.col("filingDate")))
