SELECT filerLocalId,
       CAST(coalesce(sum(calculated_Amount) FILTER (WHERE rec_Type IN ('RCPT', 'S497')), 0) AS DECIMAL(28,2)) AS receipts,
       CAST(coalesce(sum(calculated_Amount) FILTER (WHERE rec_Type = 'EXPN'), 0) AS DECIMAL(28,2)) AS expenditures,
       count(*) AS lines
FROM v1_transactions
WHERE filingId IN (SELECT id FROM v1_filings
                   WHERE id NOT IN (SELECT amendedFilingId FROM v1_filings WHERE amendedFilingId IS NOT NULL))
  AND memo_Code IS DISTINCT FROM true
GROUP BY filerLocalId
