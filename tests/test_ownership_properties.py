"""Ownership laws checked against a day-by-day model on random periods."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicledger.operators import periods as P
from civicledger.operators import reconcile as R
from tests.builders import filing, frames, line

BASE = dt.date(2020, 1, 1)


def order(r):
    return (r[0] is not None, r[0] or "", r[1], r[2])


def model_runs(periods):
    """Brute force: every day to its newest covering filing, then maximal runs."""
    def key(p):
        return (p["filed"] is not None, p["filed"] or "", p["seq"] is not None, p["seq"] or 0, p["nid"])
    owner = {}
    for p in periods:
        d = p["start"]
        while d <= p["end"]:
            k = (p["filer"], d)
            if k not in owner or key(p) > key(owner[k]):
                owner[k] = p
            d += dt.timedelta(days=1)
    runs = []
    for (filer, d), p in sorted(owner.items(), key=lambda kv: (str(kv[0][0]), kv[0][1])):
        if runs and runs[-1][0] == filer and runs[-1][1] == p["nid"] and runs[-1][3] + dt.timedelta(days=1) == d:
            runs[-1][3] = d
        else:
            runs.append([filer, p["nid"], d, d])
    return sorted((tuple(r) for r in runs), key=order)


def random_periods(rng, filers, per_filer):
    out = []
    for f in range(filers):
        for i in range(rng.randint(1, per_filer)):
            start = BASE + dt.timedelta(days=rng.randint(0, 120))
            end = start + dt.timedelta(days=rng.randint(-5, 90))
            filed = None if rng.random() < 0.1 else (BASE + dt.timedelta(days=rng.choice([200, 210, 220, 230]))).isoformat()
            seq = None if rng.random() < 0.1 else rng.randint(0, 3)
            out.append({"filer": None if f == 0 else f"N{f}", "nid": f"F{f:03d}{i:03d}", "start": start,
                        "end": end, "filed": filed, "seq": seq})
    return out


def spark_runs(spark, periods):
    rows = [filing(p["nid"], p["filer"], 460, p["start"].isoformat(), p["end"].isoformat(), None, seq=p["seq"])
            for p in periods]
    fixed = []
    for r, p in zip(rows, periods):
        meta = list(r[4])
        meta[4] = "2020-01-01"
        meta[5] = None if p["filed"] is None else f"{p['filed']}T12:00:00-08:00"
        fixed.append(r[:4] + (tuple(meta),))
    df = frames(spark, filings=fixed)["filings"]
    return df, P.period_ownership(P.periodic_filings(df))


def test_random_filers_match_model(spark):
    periods = random_periods(random.Random(7), filers=120, per_filer=12)
    _, runs = spark_runs(spark, periods)
    got = sorted(((r.filer_nid, r.filing_nid, r.lo, r.hi) for r in runs.collect()), key=order)
    assert got == model_runs(periods)


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_laws(spark, seed):
    periods = random_periods(random.Random(seed), filers=6, per_filer=6)
    df, runs = spark_runs(spark, periods)
    got = [(r.filer_nid, r.filing_nid, r.lo, r.hi) for r in runs.collect()]
    # Runs of one filer never overlap.
    by_filer = {}
    for filer, _, lo, hi in got:
        by_filer.setdefault(filer, []).append((lo, hi))
    for spans in by_filer.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    # Their union is the union of the filer's periods.
    for filer, spans in by_filer.items():
        owned = {lo + dt.timedelta(days=i) for lo, hi in spans for i in range((hi - lo).days + 1)}
        covered = {p["start"] + dt.timedelta(days=i) for p in periods if p["filer"] == filer
                   for i in range((p["end"] - p["start"]).days + 1)}
        assert owned == covered
    # Input order does not matter.
    shuffled = df.orderBy(F.rand(seed))
    again = sorted(((r.filer_nid, r.filing_nid, r.lo, r.hi)
                    for r in P.period_ownership(P.periodic_filings(shuffled)).collect()), key=order)
    assert again == sorted(got, key=order)


def test_newest_filing_owns_its_whole_period(spark):
    periods = random_periods(random.Random(11), filers=30, per_filer=8)
    _, runs = spark_runs(spark, periods)
    got = runs.collect()
    for filer in {p["filer"] for p in periods}:
        mine = [p for p in periods if p["filer"] == filer and p["start"] <= p["end"]]
        if not mine:
            continue
        newest = max(mine, key=lambda p: (p["filed"] is not None, p["filed"] or "", p["seq"] is not None,
                                          p["seq"] or 0, p["nid"]))
        days = sum((r.hi - r.lo).days + 1 for r in got if r.filing_nid == newest["nid"])
        assert days == (newest["end"] - newest["start"]).days + 1


def test_reconciliation_is_idempotent(spark, data_root):
    from civicledger.sources import Tables
    t = Tables(spark, f"{data_root}/odd")
    once = R.reconcile_transactions(t.transactions(), t.filings())
    twice = R.reconcile_transactions(once, t.filings())
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_exempt_lines_stay(spark):
    filings = [filing("A", "N1", 460, "2024-01-01", "2024-01-31", "2024-02-01"),
               filing("B", "N1", 460, "2024-01-01", "2024-01-31", "2024-02-02"),
               filing("L", "N1", 497, None, None, "2024-01-10")]
    lines = [line("A", "N1", "u", None, "F460A", amount="1"),
             line("A", "N1", "e", "", "F460A", amount="1"),
             line("A", "N1", "x", "2024-13-45", "F460A", amount="1"),
             line("L", "N1", "s", "2024-01-05", "F497P1", amount="1", rec_type="S497"),
             line("A", "N1", "d", "2024-01-05T00:00:00-08:00", "F460A", amount="1")]
    f = frames(spark, filings=filings, lines=lines)
    kept = sorted(r.transaction.tranId for r in R.reconcile_transactions(f["transactions"], f["filings"]).collect())
    assert kept == ["e", "s", "u", "x"]


def test_one_filer_with_thousands_of_filings(spark):
    # A single committee holding most filings: overlapping amendments of the same few periods.
    rng = random.Random(3)
    periods = []
    for i in range(3000):
        start = BASE + dt.timedelta(days=rng.choice([0, 31, 60, 91, 121, 152]) + rng.randint(0, 3))
        periods.append({"filer": "HOT", "nid": f"H{i:05d}", "start": start,
                        "end": start + dt.timedelta(days=rng.randint(20, 120)),
                        "filed": (BASE + dt.timedelta(days=rng.randint(150, 900))).isoformat(),
                        "seq": rng.randint(0, 3)})
    periods += random_periods(random.Random(4), filers=20, per_filer=5)
    _, runs = spark_runs(spark, periods)
    got = sorted(((r.filer_nid, r.filing_nid, r.lo, r.hi) for r in runs.collect()), key=order)
    assert got == model_runs(periods)


def test_ranking_splits_a_hot_filer_and_stays_exact(spark):
    from pyspark.sql import Window
    rows = [("HOT" if i % 10 else f"N{i % 7}", f"F{i:05d}", i % 97) for i in range(5000)] + [(None, "X1", 3),
                                                                                            (None, "X2", 3)]
    df = spark.createDataFrame(rows, "filer string, filing string, score int")
    order = [F.col("score").desc(), F.col("filing").desc()]
    got = P.ranked_within(df, "filer", -F.floor(F.col("score") / 10), order)
    expected = df.withColumn("_rank", F.row_number().over(Window.partitionBy("filer").orderBy(*order)))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
