SELECT id, agency, isEfiled, hasImage, timezone('UTC', try_cast(filingDate AS TIMESTAMPTZ)) AS filingDate, title,
       form, filerName, filerLocalId, filerStateId, amendmentSequenceNumber, amendedFilingId,
       CAST(year(timezone('UTC', try_cast(filingDate AS TIMESTAMPTZ))) AS INTEGER) AS year
FROM v1_filings
WHERE id NOT IN (SELECT amendedFilingId FROM v1_filings WHERE amendedFilingId IS NOT NULL)
