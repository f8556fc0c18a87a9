SELECT * FROM v1_transactions
WHERE filingId IN (SELECT id FROM v1_filings
                   WHERE id NOT IN (SELECT amendedFilingId FROM v1_filings WHERE amendedFilingId IS NOT NULL))
