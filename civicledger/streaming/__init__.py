"""Structured Streaming: incremental reconciliation, contributions, totals and the filings snapshot."""
from civicledger.streaming.snapshot import FilingSnapshot, start_snapshot_stream

__all__ = [ "FilingSnapshot",
           "start_snapshot_stream"]
