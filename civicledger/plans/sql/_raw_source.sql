flatten_source AS (SELECT * FROM v2_transactions WHERE transaction IS NOT NULL)
