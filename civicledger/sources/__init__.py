"""Sources: stored tables, raw JSON snapshots, typed lookup files and the paged service."""
from civicledger.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"
           ]
