"""civicledger: campaign-finance disclosure processing on Apache Spark.

The library reads raw filings, transaction lines and filers, resolves amended
and overlapping reports so that every reporting day belongs to the newest
filing, cleans and classifies contributors, joins the result to committee
rosters and code tables, and publishes contribution and expenditure tables.
Every step is a lazy DataFrame transformation; nothing runs at import.
"""

__version__ = "0.1.0"
