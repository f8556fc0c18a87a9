"""Relational database sink over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column types of the typed v1 filings table: ids stay text, the instant is a
# timestamp, and the boolean flags and small integers keep their types.
V1_FILING_COLUMN_TYPES = (
    "id VARCHAR(64), agency INTEGER, isEfiled BOOLEAN, hasImage BOOLEAN, filingDate TIMESTAMP, "
    "title VARCHAR(512), form INTEGER, filerName VARCHAR(512), filerLocalId VARCHAR(64), "
    "filerStateId VARCHAR(64), amendmentSequenceNumber INTEGER, amendedFilingId VARCHAR(64)"
)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               column_types: str | None = None, properties: dict[str, str] | None = None,
               partitions: int | None = None) -> None:
    """Replace (``overwrite``) or extend (``append``) a database table.

    ``column_types`` overrides the types used when the table is created.
    ``partitions`` bounds the number of concurrent connections.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    out = df if partitions is None else df.coalesce(partitions)
    writer = out.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def typed_v1_filings(v1_filings: DataFrame) -> DataFrame:
    """v1 filings with the database types: text ids, UTC filing instant."""
    from civicledger.operators.flatten import conform_v1_filings
    return conform_v1_filings(v1_filings).select(*[F.col(c) for c in v1_filings.columns])
