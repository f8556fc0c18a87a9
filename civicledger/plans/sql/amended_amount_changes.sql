WITH d AS (SELECT DISTINCT filerNid, transaction.tranId AS tran_id, filingNid, calculatedAmount
           FROM v2_transactions WHERE transaction IS NOT NULL)
SELECT filerNid AS filer_nid, tran_id, count(DISTINCT filingNid) AS filings,
       min(calculatedAmount) AS min_amount, max(calculatedAmount) AS max_amount
FROM d GROUP BY filerNid, tran_id
HAVING count(DISTINCT filingNid) >= 2 AND count(DISTINCT calculatedAmount) >= 2
