WITH RECURSIVE versions AS (
  SELECT id, coalesce(amendedFilingId, id) AS original_id FROM v1_filings
  WHERE amendedFilingId IS NULL OR amendedFilingId NOT IN (SELECT id FROM v1_filings)
  UNION ALL
  SELECT f.id, v.original_id FROM v1_filings f JOIN versions v ON f.amendedFilingId = v.id
)
SELECT original_id, count(*) OVER (PARTITION BY original_id) AS versions, id, amendmentSequenceNumber, form, filerName,
       filerLocalId, filerStateId, timezone('UTC', try_cast(f.filingDate AS TIMESTAMPTZ)) AS filingDate
FROM versions JOIN v1_filings f USING (id)
QUALIFY row_number() OVER (PARTITION BY original_id ORDER BY amendmentSequenceNumber DESC,
                           try_cast(f.filingDate AS TIMESTAMPTZ) DESC NULLS LAST, id DESC) = 1
