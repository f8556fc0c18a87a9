"""Date and instant parsing.

Days are taken as written: ``2021-12-31T20:00:00-08:00`` is the day
2021-12-31, never shifted into the next UTC day. Instants with an offset are
converted to UTC. Unparsable text gives null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_as_written(c: Column) -> Column:
    """Calendar day in the first ten characters of an ISO date or timestamp."""
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def midnight(day: Column) -> Column:
    """Midnight of a day, as a timestamp without time zone."""
    return day.cast("timestamp_ntz")


def instant(c: Column) -> Column:
    """UTC instant named by an ISO timestamp with offset; null if unparsable.

    Fractions beyond microseconds are truncated.
    """
    return F.try_to_timestamp(c)


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")))
