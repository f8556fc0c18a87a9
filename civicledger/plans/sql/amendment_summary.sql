SELECT count(*) AS filings,
       count(*) FILTER (WHERE amendmentSequenceNumber > 0) AS amendments,
       count(amendedFilingId) AS amended_refs,
       count(DISTINCT amendedFilingId) AS distinct_amended_refs,
       count(*) FILTER (WHERE id NOT IN (SELECT amendedFilingId FROM v1_filings WHERE amendedFilingId IS NOT NULL)) AS survivors
FROM v1_filings
