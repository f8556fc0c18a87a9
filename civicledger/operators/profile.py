"""Profiles of the raw transaction and filing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.operators.flatten import complete_transactions
from civicledger.operators.reconcile import RAW_TRANSACTION_COLUMNS


def distinct_transaction_forms(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(F.col("calTransactionType").alias("form")).agg(F.count(F.lit(1)).alias("lines"))


def distinct_expenditure_descriptions(transactions: DataFrame, expenditure_form: str = "F460E") -> DataFrame:
    rows = complete_transactions(transactions).where(F.col("calTransactionType") == expenditure_form)
    return rows.groupBy(F.col("transaction.tranCode").alias("expn_code"),
                        F.col("transaction.tranDscr").alias("description")).agg(F.count(F.lit(1)).alias("lines"))


def schedule_counts(transactions: DataFrame) -> DataFrame:
    form = F.col("calTransactionType")
    return transactions.agg(
        F.count_if(form == "F460A").alias("f460a"),
        F.count_if(form == "F460E").alias("f460e"),
        F.count(F.lit(1)).alias("total"),
    )


def transactions_per_filing(filings: DataFrame, transactions: DataFrame) -> DataFrame:
    """Filings read, their lines and mean lines per filing (a filing without lines counts 0)."""
    ids = filings.select(F.col("filingNid").alias("_id")).distinct()
    per_filing = transactions.groupBy(F.col("filingNid").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    joined = ids.join(per_filing, "_id", "left").withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)))
    return joined.agg(
        F.count(F.lit(1)).alias("filings"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("lines"),
        F.avg("_n").cast("double").alias("mean_lines"),
    )


def first_match(filings: DataFrame, transactions: DataFrame, filers: DataFrame) -> DataFrame:
    """The first line, by filing and line id with nulls last, of each kind; a kind without any has no row.

    One pass over the lines finds the first of each kind per filing and filer;
    what is known of those is joined to that small table.
    """
    form, tran = F.col("calTransactionType"), F.col("transaction.tranId")
    line = F.struct(tran.isNull().alias("last"), tran.alias("tran_id"))
    firsts = complete_transactions(transactions).groupBy("filingNid", "filerNid").agg(
        F.min(F.when(form == "F460A", line)).alias("contribution"), F.min(F.when(form == "F460E", line)).alias("expenditure"),
        F.min(line).alias("any"))
    known = filings.select("filingNid", F.lit(True).alias("_known")).distinct()
    candidates = filers.where(F.col("candidateName").isNotNull()).select("filerNid", F.lit(True).alias("_candidate")).distinct()

    def first(found: Column) -> Column:
        filing = F.col("filingNid")
        return F.min(F.when(found.isNotNull(), F.struct(filing.isNull().alias("last"), filing.alias("filing_nid"), found.alias("line"))))

    no_line = F.struct(F.lit(True).alias("last"), F.lit(None).cast("string").alias("tran_id"))
    kinds = {
        "filing_with_contribution": F.when(F.col("_known") & F.col("contribution").isNotNull(), no_line),
        "contribution": F.col("contribution"),
        "expenditure": F.col("expenditure"),
        "candidate_line": F.when(F.col("_candidate"), F.col("any")),
    }
    found = firsts.join(known, "filingNid", "left").join(candidates, "filerNid", "left").agg(
        *(first(line).alias(kind) for kind, line in kinds.items()))
    rows = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("first")) for kind in kinds))
    return found.select(F.inline(rows)).where("first is not null").select(
        "kind", "first.filing_nid", F.col("first.line.tran_id").alias("tran_id"))


def _row_hash(cols: tuple[str, ...]) -> Column:
    return F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))


def duplicate_transaction_rows(transactions: DataFrame) -> DataFrame:
    """Raw rows that arrive more than once, identical in every field.

    A first pass groups only a 96-bit hash of each row, so the full rows that
    are shuffled and compared are just those whose hash repeats.
    """
    cols = RAW_TRANSACTION_COLUMNS
    hashed = transactions.withColumn("_h", _row_hash(cols))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    return (
        candidates.groupBy("_h", *cols).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.col("filingNid").alias("filing_nid"), F.col("transaction.tranId").alias("tran_id"), "copies")
    )


def amended_amount_changes(transactions: DataFrame) -> DataFrame:
    """Line ids that appear on several filings of a filer with differing amounts.

    Least and greatest values tell which ids change, so filings are counted for those only.
    """
    lines = complete_transactions(transactions).select(
        F.col("filerNid").alias("filer_nid"), F.col("transaction.tranId").alias("tran_id"),
        F.col("filingNid").alias("_filing"), F.col("calculatedAmount").alias("_amount"))
    changed = (
        lines.groupBy("filer_nid", "tran_id")
        .agg(F.min("_filing").alias("_first"), F.max("_filing").alias("_last"),
             F.min("_amount").alias("min_amount"), F.max("_amount").alias("max_amount"))
        .where("_first < _last and min_amount < max_amount")
        .select(F.col("filer_nid").alias("_filer"), F.col("tran_id").alias("_id"), "min_amount", "max_amount")
    )
    same = F.col("filer_nid").eqNullSafe(F.col("_filer")) & F.col("tran_id").eqNullSafe(F.col("_id"))
    return lines.join(changed, same).groupBy("filer_nid", "tran_id", "min_amount", "max_amount").agg(
        F.count_distinct("_filing").alias("filings")).select("filer_nid", "tran_id", "filings", "min_amount", "max_amount")
