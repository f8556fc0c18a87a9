"""Incremental updates: a later filing retracts lines, replays change nothing, order does not matter."""

import datetime as dt
import tempfile
import threading
from pathlib import Path

import pytest

from civicledger.operators.reconcile import reconcile_transactions
from civicledger.operators.reports import committee_contribution_totals
from civicledger.plans.publish import build_contributions
from civicledger.streaming import FilingSnapshot
from tests.builders import filing, frames


def _ids(df):
    return sorted(r.transaction.tranId for r in df.collect())


def test_snapshot_merge_keeps_latest_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="civicledger-snapshot-") + "/filings"
    snap = FilingSnapshot(spark, path, buckets=4)
    old = frames(spark, filings=[filing("X", "N1", 460, "2024-01-01", "2024-01-31", "2024-02-01", name="Old"),
                                 filing("Y", "N1", 460, "2024-01-01", "2024-01-31", "2024-02-01", name="Kept")])
    new = frames(spark, filings=[filing("X", "N1", 460, "2024-01-01", "2024-01-31", "2024-03-01", name="New"),
                                 filing("Y", "N1", 460, "2024-01-01", "2024-01-31", "2024-01-15", name="Older")])
    snap.merge(old["filings"], 0)
    snap.merge(new["filings"], 1)
    snap.merge(new["filings"], 1)
    got = {r.filingNid: r.filerMeta.commonName for r in snap.table().collect()}
    assert got == {"X": "New", "Y": "Kept"}
