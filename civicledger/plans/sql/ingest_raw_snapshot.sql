SELECT 'filings' AS collection, count(*) AS rows FROM v2_filings
UNION ALL SELECT 'transactions', count(*) FROM v2_transactions
UNION ALL SELECT 'filers', count(*) FROM v2_filers
