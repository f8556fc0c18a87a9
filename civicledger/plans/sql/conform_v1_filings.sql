SELECT id, agency, isEfiled, hasImage, timezone('UTC', try_cast(filingDate AS TIMESTAMPTZ)) AS filingDate, title,
       form, filerName, filerLocalId, filerStateId, amendmentSequenceNumber, amendedFilingId
FROM v1_filings
