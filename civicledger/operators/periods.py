"""Reporting periods and which filing owns which day.

Forms 460 and 465 each cover a reporting period. Amendments and overlapping
reports repeat days, so every calendar day of a filer belongs to the newest
periodic filing covering it. Newer means a later legal filing instant, then a
higher amendment number, then a higher filing id (text order); nulls are
oldest. A null filer id is one filer of its own: its filings compete with
each other.

Ownership is computed without any range join and without putting a filer's
filings in one task:

1. Every period ``[a, b]`` is split into its canonical power-of-two blocks
   over the day axis (at most two per level, ``log2(b - a + 1)`` levels), and
   blocks are reduced by ``(filer, level, block)`` to the newest filing —
   a map-side-combined aggregation, so a filer with very many filings only
   produces one row per distinct block.
2. The filer's distinct boundaries (every start and every end + 1) cut the
   day axis into segments on which ownership is constant. There are at most
   two per distinct day, however many filings a filer has.
3. A segment's owner is the newest filing among the blocks containing its
   first day: one equi-join on ``(filer, level, day >> level)``.
4. Adjacent segments with the same owner merge into maximal runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger import functions as X
from civicledger.config import DEFAULT, Settings

# Day numbers count from 0001-01-01 (719,162 days before 1970-01-01), so
# every Spark date is in [0, 2**22).
_UNIX_OFFSET = 719_162
_LEVELS = 22


def _day_number(d: Column) -> Column:
    return F.unix_date(d) + F.lit(_UNIX_OFFSET)


def _day(n: Column) -> Column:
    return F.date_from_unix_date(n - F.lit(_UNIX_OFFSET))


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def periodic_filings(filings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per distinct periodic filing with a complete reporting period.

    Copies of one record (equal ``filingNid``) count once. ``thru_date`` may
    precede ``from_date``, and a bound that is no date is null; such filings own no day.
    """
    meta = F.col("filingMeta")
    strings = F.col("filerMeta.strings")
    complete = (
        F.col("specificationRef.name").isin(*settings.periodic_forms)
        & _nonempty(meta["legalFilingDate"]) & _nonempty(meta["startDate"]) & _nonempty(meta["endDate"])
    )
    # Project to flat columns before removing copies, so the deduplication
    # shuffles narrow rows rather than the nested records.
    return (
        filings.where(complete)
        .select(
            F.col("filerMeta.filerId").alias("filer_nid"),
            F.col("filingNid").alias("filing_nid"),
            F.col("specificationRef.name").alias("form"),
            X.day_as_written(meta["startDate"]).alias("from_date"),
            X.day_as_written(meta["endDate"]).alias("thru_date"),
            X.instant(meta["legalFilingDateTime"]).alias("filed_at"),
            meta["amendmentType"].alias("amendment_type"),
            meta["amendmentSequence"].alias("amendment_sequence"),
            F.try_element_at(strings, F.lit(settings.filing_reg_type_key)).alias("reg_type"),
            F.try_element_at(strings, F.lit(settings.filing_sos_key)).alias("sos_id"),
            F.col("filerMeta.commonName").alias("committee_name"),
        )
        .dropDuplicates(["filing_nid"])
    )


def newness(filed_at: str = "filed_at", sequence: str = "amendment_sequence",
            filing: str = "filing_nid") -> Column:
    """Sort key of a filing: the greater key is the newer filing; nulls are oldest."""
    return F.struct(
        F.col(filed_at).isNotNull().alias("has_instant"),
        F.coalesce(F.col(filed_at), F.lit(0).cast("timestamp")).alias("instant"),
        F.col(sequence).isNotNull().alias("has_sequence"),
        F.coalesce(F.col(sequence), F.lit(0)).alias("sequence"),
        F.col(filing).alias("filing"),
    )


def _newest_first(filed_at: str, sequence: str, filing: str) -> list[Column]:
    return [F.col(filed_at).desc_nulls_last(), F.col(sequence).desc_nulls_last(), F.col(filing).desc_nulls_last()]


def ranked_within(df: DataFrame, group: str, piece: Column, order: list[Column]) -> DataFrame:
    """Add ``_rank``: 1, 2, ... within ``group`` in ``order``, exactly, without one task per group.

    ``piece`` is computed from each row and ascends with ``order``. Rows are
    numbered within each (group, piece), and each piece is offset by the sizes
    of the group's earlier pieces: a small table of one row per piece.
    """
    pieces = df.withColumn("_piece", piece)
    local = pieces.withColumn("_local", F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order)))
    before = F.sum("_size").over(Window.partitionBy(group).orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1))
    offsets = pieces.groupBy(group, "_piece").agg(F.count(F.lit(1)).alias("_size")).select(
        F.col("_piece").alias("_o_piece"), F.col(group).alias("_o_group"), F.coalesce(before, F.lit(0)).alias("_offset"))
    joined = local.join(offsets, (F.col("_piece") == F.col("_o_piece")) & F.col(group).eqNullSafe(F.col("_o_group")))
    return joined.withColumn("_rank", (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_piece", "_local", "_o_piece", "_o_group", "_offset")


def running_totals(df: DataFrame, group: str, piece: Column, order: list[Column], totals: list[str]) -> DataFrame:
    """``df`` with each of ``totals`` summed over the rows of ``group`` up to and including each row, in ``order``.

    Exact without one task per group, in the same way as :func:`ranked_within`.
    """
    pieces = df.withColumn("_piece", piece)
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.groupBy(group, "_piece").agg(*(F.sum(c).alias(f"_sum_{c}") for c in totals)).select(
        F.col(group).alias("_o_group"), F.col("_piece").alias("_o_piece"),
        *(F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in totals))
    within = Window.partitionBy(group, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = pieces.join(offsets, (F.col("_piece") == F.col("_o_piece")) & F.col(group).eqNullSafe(F.col("_o_group")))
    return joined.select(*(c for c in df.columns if c not in totals),
                         *((F.col(f"_before_{c}") + F.sum(c).over(within)).cast(df.schema[c].dataType).alias(c) for c in totals))


def filing_priority(periods: DataFrame, filer: str = "filer_nid", filing: str = "filing_nid",
                    filed_at: str = "filed_at", sequence: str = "amendment_sequence") -> DataFrame:
    """Rank of each filing among its filer's periodic filings; 1 is the newest, no ties."""
    # A filer's filings are numbered day by day, the newest day first and filings without an instant last.
    day = F.coalesce(-F.unix_date(F.to_date(filed_at)), F.lit(2**31 - 1))
    ranked = ranked_within(periods, filer, day, _newest_first(filed_at, sequence, filing))
    return ranked.select(filer, filing, F.col("_rank").alias("priority"))


def superseded_periods(periods: DataFrame, filer: str = "filer_nid", filing: str = "filing_nid",
                       start: str = "from_date", end: str = "thru_date", filed_at: str = "filed_at",
                       sequence: str = "amendment_sequence") -> DataFrame:
    """Flag filings whose exact period a newer filing of the same filer repeats.

    The newest filing of each (filer, start, end) is found with an aggregation
    and joined back, so a heavily repeated period is combined map-side.
    """
    keyed = periods.withColumn("_key", newness(filed_at, sequence, filing))
    newest = keyed.groupBy(filer, start, end).agg(F.max("_key").alias("_newest")).select(
        F.col(filer).alias("_n_filer"), F.col(start).alias("_n_start"), F.col(end).alias("_n_end"), "_newest")
    same = (F.col(filer).eqNullSafe(F.col("_n_filer")) & F.col(start).eqNullSafe(F.col("_n_start"))
            & F.col(end).eqNullSafe(F.col("_n_end")))
    return (
        keyed.join(newest, same, "inner")
        .select(filer, filing, start, end, (F.col("_key") != F.col("_newest")).alias("superseded"))
    )


def _shl(c: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", c, bits)


def _shr(c: Column, bits: Column) -> Column:
    return F.call_function("shiftright", c, bits)


def _valid_periods(periods: DataFrame, filer: str, start: str, end: str, key: Column) -> DataFrame:
    """Periods as day-number pairs ``[_a, _b]``; reversed periods cover nothing and are left out."""
    return periods.where(F.col(start) <= F.col(end)).select(
        F.col(filer), _day_number(F.col(start)).alias("_a"), _day_number(F.col(end)).alias("_b"),
        key.alias("_key"))


def _canonical_blocks(valid: DataFrame) -> DataFrame:
    """One row per canonical power-of-two block of each period, as ``_level`` and ``_block``."""
    a, b = F.col("_a"), F.col("_b")
    lv = F.col("_level")
    one = F.lit(1)
    size = _shl(one, lv)
    first = _shr(a + size - 1, lv)                    # first block inside [a, b]
    last = _shr(b + 1, lv) - 1                        # last block inside [a, b]
    parent_first = _shr(a + 2 * size - 1, lv + 1)
    parent_last = _shr(b + 1, lv + 1) - 1
    j = F.col("_block")
    parent = _shr(j, one)
    canonical = (j >= first) & (j <= last) & ~((parent >= parent_first) & (parent <= parent_last))
    top = F.floor(F.log2(b - a + 1)).cast("int")
    return (
        valid
        .withColumn("_level", F.explode(F.sequence(F.lit(0), top)))
        .withColumn("_block", F.explode(F.array_distinct(F.array(first, last))))
        .where(canonical)
    )


def _blocks(valid: DataFrame, filer: str) -> DataFrame:
    """Canonical blocks of all periods, reduced to the newest filing per block."""
    return _canonical_blocks(valid).groupBy(filer, "_level", "_block").agg(F.max("_key").alias("_key"))


def newer_cover(periods: DataFrame, days: DataFrame, least: Column) -> DataFrame:
    """For each filing and day of ``days``, what replaces the filing there: ``filing_nid``, ``day``, ``replaced_by``.

    ``replaced_by`` is the smallest ``least`` among the filer's newer filings
    whose period covers the day, or null: with the filings' newness it tells
    the next newer one, with their filing dates the first one to arrive.
    Periods are cut into power-of-two blocks, and a day looks only at the
    blocks around it, so a period of centuries costs a few rows more than one
    of months. In each block filings and days are read from the newest filing
    down, keeping the smallest value so far.
    """
    valid = _valid_periods(periods.withColumn("_least", least), "filer_nid", "from_date", "thru_date",
                           F.struct(newness().alias("newness"), F.col("_least").alias("least")))
    covers = _canonical_blocks(valid).select(
        "filer_nid", "_level", "_block", F.col("_key.newness").alias("_key"), F.col("_key.least").alias("_least"),
        F.lit(None).cast("date").alias("day"))
    levels = covers.agg(F.collect_set("_level")).scalar()
    keyed = periods.select("filer_nid", "filing_nid", newness().alias("_key"))
    asked = days.select("filing_nid", "day").join(keyed, "filing_nid").withColumn("_levels", levels).withColumn(
        "_level", F.explode("_levels")).select(
            "filer_nid", "_level", _shr(_day_number(F.col("day")), F.col("_level")).alias("_block"), "_key",
            F.lit(None).cast(covers.schema["_least"].dataType).alias("_least"), "day")
    # A filing's days come before the filing itself, so only newer ones lie before them.
    newest_first = Window.partitionBy("filer_nid", "_level", "_block").orderBy(
        F.desc("_key"), F.desc(F.col("day").isNotNull())).rowsBetween(Window.unboundedPreceding, -1)
    met = covers.union(asked).withColumn("_met", F.min("_least").over(newest_first))
    return met.where("day is not null").groupBy(F.col("_key.filing").alias("filing_nid"), "day").agg(F.min("_met").alias("replaced_by"))


def _segments(valid: DataFrame, filer: str) -> DataFrame:
    """Half-open segments between a filer's consecutive distinct boundaries, as ``[_lo, _hi]``.

    Boundaries are reduced to distinct days first, so one filer yields at most
    two rows per distinct day whatever its number of filings.
    """
    bounds = valid.select(filer, F.explode(F.array(F.col("_a"), F.col("_b") + 1)).alias("_lo")).distinct()
    by_filer = Window.partitionBy(filer).orderBy("_lo")
    return bounds.withColumn("_hi", F.lead("_lo").over(by_filer) - 1).where(F.col("_hi").isNotNull())


def _segment_owners(valid: DataFrame, segments: DataFrame, filer: str) -> DataFrame:
    """Covered segments with the greatest key among the periods covering them."""
    probes = segments.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1)))).withColumn(
        "_block", _shr(F.col("_lo"), F.col("_level")))
    blocks = _blocks(valid, filer).select(F.col(filer).alias("_b_filer"), F.col("_level").alias("_b_level"),
                                          F.col("_block").alias("_b_block"), "_key")
    same = (F.col(filer).eqNullSafe(F.col("_b_filer")) & (F.col("_level") == F.col("_b_level"))
            & (F.col("_block") == F.col("_b_block")))
    return (
        probes.join(blocks, same, "inner")
        .groupBy(filer, "_lo", "_hi")
        .agg(F.max("_key").alias("_best"))
    )


def period_ownership(periods: DataFrame, filer: str = "filer_nid", filing: str = "filing_nid",
                     start: str = "from_date", end: str = "thru_date", key: Column | None = None) -> DataFrame:
    """Maximal runs of days owned by one filing: ``filer, filing, lo, hi`` (inclusive).

    A filing owns each day of its period that no newer filing of the same
    filer covers. A period whose start is after its end covers no day. ``key``
    orders filings (greater is newer) and must carry the filing id in a field
    named ``filing``; by default :func:`newness`.
    """
    key = newness(filing=filing) if key is None else key
    valid = _valid_periods(periods, filer, start, end, key)
    owned = _segment_owners(valid, _segments(valid, filer), filer).withColumn("_owner", F.col("_best")["filing"])

    # Gaps and islands: a new run starts where the owner changes or a gap opens.
    w = Window.partitionBy(filer).orderBy("_lo")
    prev_owner = F.lag("_owner").over(w)
    starts = prev_owner.isNull() | (prev_owner != F.col("_owner")) | (F.lag("_hi").over(w) + 1 != F.col("_lo"))
    runs = owned.withColumn("_start", starts.cast("int")).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (
        runs.groupBy(filer, "_owner", "_run")
        .agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
        .select(F.col(filer), F.col("_owner").alias(filing), _day(F.col("_lo")).alias("lo"),
                _day(F.col("_hi")).alias("hi"))
    )


def day_owners(runs: DataFrame, days: DataFrame) -> DataFrame:
    """The owner of each day of ``days``: ``filer_nid``, ``day``, ``owner_filing_nid``; days nobody owns have no row.

    ``runs`` are those of :func:`period_ownership`. They are looked up by
    their power-of-two blocks, one equi-join however long a run is.
    """
    valid = _valid_periods(runs, "filer_nid", "lo", "hi", F.col("filing_nid"))
    blocks = _canonical_blocks(valid).select("filer_nid", "_level", "_block", F.col("_key").alias("owner_filing_nid"))
    asked = days.select("filer_nid", "day").where("day is not null").distinct().withColumn(
        "_level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1)))).withColumn(
            "_block", _shr(_day_number(F.col("day")), F.col("_level")))
    return asked.join(blocks, ["filer_nid", "_level", "_block"]).select("filer_nid", "day", "owner_filing_nid")


def reporting_gaps(periods: DataFrame, filer: str = "filer_nid", start: str = "from_date",
                   end: str = "thru_date") -> DataFrame:
    """Runs of days no period covers, strictly between a filer's first and last covered day.

    Segments between boundaries that no period covers are exactly these gaps:
    the segment after a start is always covered, so two uncovered segments are
    never adjacent, and no segment lies beyond the last end.
    """
    valid = _valid_periods(periods, filer, start, end, F.struct(F.lit(True).alias("filing")))
    segments = _segments(valid, filer)
    covered = _segment_owners(valid, segments, filer).select(
        F.col(filer).alias("_c_filer"), F.col("_lo").alias("_c_lo"))
    same = F.col(filer).eqNullSafe(F.col("_c_filer")) & (F.col("_lo") == F.col("_c_lo"))
    gaps = segments.join(covered, same, "left_anti")
    return gaps.select(
        F.col(filer),
        _day(F.col("_lo")).alias("gap_start"),
        _day(F.col("_hi")).alias("gap_end"),
        (F.col("_hi") - F.col("_lo") + 1).cast("int").alias("days"),
    )


def filing_deadline_compliance(periods: DataFrame, deadlines: DataFrame, filed_on: str = "filed_on") -> DataFrame:
    """Each periodic filing with the deadline of its reporting period and the days it was filed late.

    The deadline is the earliest calendar deadline whose reporting period ends
    on the filing's end date (the calendar repeats rows across elections);
    filings whose period end is not in the calendar get no deadline, and without
    a deadline or a filing day it is unknown whether they were late.
    """
    by_end = deadlines.groupBy(F.col("report_period_end").alias("_end")).agg(
        F.min("filing_deadline").alias("deadline"))
    joined = periods.join(by_end, F.col("thru_date") == F.col("_end"), "left")
    late = F.datediff(F.col(filed_on), F.col("deadline"))
    return joined.select(
        "filer_nid", "filing_nid", "thru_date", "deadline", F.col(filed_on).alias("filed_on"),
        F.when(late.isNotNull(), F.greatest(late, F.lit(0))).alias("days_late"),
        F.when(F.col("deadline").isNotNull(), late <= 0).alias("on_time"),
    )
