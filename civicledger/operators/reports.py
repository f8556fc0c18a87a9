"""Summaries of the published contributions and expenditures.

Every summary aggregates with partial (map-side) aggregation, so a committee
holding a large share of all lines is combined before the shuffle. Top-k
rankings first rank within ``(committee, hash bucket of name)`` and then
among the bucket winners, so no single task ranks all of one committee's
names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger import functions as X
from civicledger.scratch import stored

MONEY = "decimal(28,2)"
_TOP_K_BUCKETS = 32


def _total(c: str = "amount") -> Column:
    return F.coalesce(F.sum(c).cast(MONEY), F.lit(0).cast(MONEY))


def committee_contribution_totals(contributions: DataFrame, *parts: str) -> DataFrame:
    """Totals per committee and election year; apart for each value of the columns ``parts``, if given."""
    return contributions.groupBy("filer_id", "election_year", *parts).agg(
        F.count("tran_id").alias("contributions"),
        _total().alias("total_amount"),
        F.min("receipt_date").alias("first_receipt"),
        F.max("receipt_date").alias("last_receipt"),
    )


def merge_committee_totals(totals: DataFrame) -> DataFrame:
    """One row per committee and election year from the totals of its parts."""
    return totals.groupBy("filer_id", "election_year").agg(
        F.sum("contributions").alias("contributions"),
        _total("total_amount").alias("total_amount"),
        F.min("first_receipt").alias("first_receipt"),
        F.max("last_receipt").alias("last_receipt"),
    )


def contributions_by_category(contributions: DataFrame) -> DataFrame:
    return contributions.where(F.col("tran_id").isNotNull()).groupBy(
        "filer_id", "contributor_type", "contributor_category").agg(
        F.count(F.lit(1)).alias("contributions"), _total().alias("total_amount"))


def contributions_by_region(contributions: DataFrame) -> DataFrame:
    per_region = contributions.where(F.col("tran_id").isNotNull()).groupBy("filer_id", "contributor_region").agg(
        F.count(F.lit(1)).alias("contributions"), _total().alias("total_amount"))
    # At most a handful of regions per committee, so this window is small.
    committee_total = F.sum("total_amount").over(Window.partitionBy("filer_id"))
    share = F.when(committee_total != 0, F.col("total_amount").cast("double") / committee_total.cast("double"))
    return per_region.withColumn("share", share)


def top_by_total(rows: DataFrame, group: str, name: str, count_alias: str, k: int) -> DataFrame:
    """Top ``k`` names per group by total amount, then name in binary order.

    Totals are complete per (group, name) before ranking, so ranking inside
    hash buckets of the name and then among the bucket winners is exact.
    """
    totals = rows.groupBy(group, name).agg(_total().alias("total_amount"), F.count(F.lit(1)).alias(count_alias))
    order = [F.col("total_amount").desc(), F.col(name).asc()]
    bucket = F.pmod(F.xxhash64(name), F.lit(_TOP_K_BUCKETS))
    local = totals.withColumn("_bucket", bucket).withColumn(
        "_local", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))).where(
        F.col("_local") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(group, "rank", name, "total_amount", count_alias)


def top_contributors(contributions: DataFrame, k: int = 10) -> DataFrame:
    rows = contributions.where(F.col("tran_id").isNotNull() & F.col("contributor_name").isNotNull())
    return top_by_total(rows, "filer_id", "contributor_name", "contributions", k)


def top_payees(expenditures: DataFrame, k: int = 10) -> DataFrame:
    rows = expenditures.where(F.col("tran_id").isNotNull() & F.col("recipient_name").isNotNull())
    return top_by_total(rows, "filer_id", "recipient_name", "payments", k)


def expenditures_by_type(expenditures: DataFrame) -> DataFrame:
    return expenditures.groupBy("filer_id", "expenditure_type").agg(
        F.count("tran_id").alias("payments"), _total().alias("total_amount"))


def daily_contribution_series(contributions: DataFrame) -> DataFrame:
    """Per committee and day: amount that day and the running total up to it."""
    rows = contributions.where(
        F.col("filer_id").isNotNull() & F.col("receipt_date").isNotNull() & F.col("amount").isNotNull())
    daily = rows.groupBy("filer_id", F.to_date("receipt_date").alias("day")).agg(
        F.sum("amount").cast(MONEY).alias("amount"))
    running = F.sum("amount").over(
        Window.partitionBy("filer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_amount", running.cast(MONEY))


def _foldings() -> dict[str, str]:
    """Characters that lower case leaves but case folding changes, with what they become."""
    return {c: c.casefold() for c in map(chr, range(0x80, 0x20000)) if c.lower() == c != c.casefold()}


def casefold(c: Column) -> Column:
    """Unicode case folding, as Python's ``str.casefold``. Text in ASCII only needs lower case."""
    folded = F.lower(c)
    foldings = _foldings()
    single = {source: target for source, target in foldings.items() if len(target) == 1}
    full = F.translate(folded, "".join(single), "".join(single.values()))
    for source, target in foldings.items():
        if len(target) > 1:
            full = F.replace(full, F.lit(source), F.lit(target))
    return F.when(folded.rlike(r"[^\x00-\x7F]"), full).otherwise(folded)


def contributor_key(name: Column) -> Column:
    """Name with outer space removed, inner runs of space made one, case folded."""
    return casefold(F.regexp_replace(X.strip(name), r"(?U)\s+", " "))


def contributors_across_committees(contributions: DataFrame) -> DataFrame:
    rows = contributions.where(
        F.col("contributor_name").isNotNull() & F.col("zip_code").isNotNull()
        & F.col("filer_id").isNotNull() & F.col("tran_id").isNotNull())
    return (
        rows.withColumn("contributor", contributor_key(F.col("contributor_name")))
        .groupBy("contributor", "zip_code")
        .agg(F.count_distinct("filer_id").alias("committees"), F.count(F.lit(1)).alias("contributions"),
             F.sum("amount").cast(MONEY).alias("total_amount"))
        .where(F.col("committees") >= 2)
    )


def approx_distinct_contributors(contributions: DataFrame, lg_k: int = 12) -> DataFrame:
    """HLL sketch estimate of distinct contributor names per committee.

    The sketch counts small sets exactly (list mode) and merges map-side, so
    a very large committee costs one small sketch per task.
    """
    rows = contributions.where(F.col("filer_id").isNotNull() & F.col("contributor_name").isNotNull())
    return rows.groupBy("filer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("contributor_name", lg_k)).alias("contributors"))


def approx_amount_quantiles(contributions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile contribution per committee (observed values)."""
    rows = contributions.where(F.col("filer_id").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return rows.groupBy("filer_id").agg(q.alias("_q")).select(
        "filer_id", F.col("_q")[0].cast("decimal(18,2)").alias("p50"), F.col("_q")[1].cast("decimal(18,2)").alias("p90"))


PREVIEW_ORDER = ("filing_id", "tran_id", "receipt_date", "amount")


def preview_contributions(contributions: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by filing, line, date and amount (nulls last), with the full row count.

    The rows are stored first, so they are worked out once for both.
    """
    contributions, _ = stored(contributions, "preview")
    total = contributions.agg(F.count(F.lit(1))).scalar()
    rest = [c for c in contributions.columns if c not in PREVIEW_ORDER]
    order = [F.col(c).asc_nulls_last() for c in (*PREVIEW_ORDER, *rest)]
    return contributions.orderBy(*order).limit(n).select(
        "tran_id", "filing_id", "contributor_name", "amount", "receipt_date", total.alias("total_rows"))
