WITH lines AS (SELECT filingNid, transaction.tranId AS tran_id, calTransactionType, filerNid
               FROM v2_transactions WHERE transaction IS NOT NULL),
firsts AS (
  SELECT 'filing_with_contribution' AS kind, min(filingNid) AS filing_nid, CAST(NULL AS VARCHAR) AS tran_id
  FROM v2_filings WHERE filingNid IN (SELECT filingNid FROM lines WHERE calTransactionType = 'F460A')
  UNION ALL
  SELECT 'contribution', * FROM (SELECT filingNid, tran_id FROM lines WHERE calTransactionType = 'F460A'
                                 ORDER BY filingNid NULLS LAST, tran_id NULLS LAST LIMIT 1)
  UNION ALL
  SELECT 'expenditure', * FROM (SELECT filingNid, tran_id FROM lines WHERE calTransactionType = 'F460E'
                                ORDER BY filingNid NULLS LAST, tran_id NULLS LAST LIMIT 1)
  UNION ALL
  SELECT 'candidate_line', * FROM (SELECT filingNid, tran_id FROM lines
                                   WHERE filerNid IN (SELECT filerNid FROM v2_filers WHERE candidateName IS NOT NULL)
                                   ORDER BY filingNid NULLS LAST, tran_id NULLS LAST LIMIT 1)
)
SELECT * FROM firsts WHERE filing_nid IS NOT NULL
