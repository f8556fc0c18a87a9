-- include: _reconciled
, late AS (
  SELECT *, CAST(try_strptime(substr(transaction.tranDate, 1, 10), '%Y-%m-%d') AS DATE) AS tran_day,
         lower(regexp_replace(allNames, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS name
  FROM (SELECT DISTINCT * FROM v2_transactions WHERE calTransactionType = 'F497P1')
), seen AS (
  SELECT DISTINCT filerNid, calculatedAmount, lower(regexp_replace(allNames, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS name,
         CAST(try_strptime(substr(transaction.tranDate, 1, 10), '%Y-%m-%d') AS DATE) AS tran_day
  FROM reconciled WHERE calTransactionType IN ('F460A', 'F460C')
)
SELECT l.filerNid AS filer_nid, l.filingNid AS filing_nid, l.transaction.tranId AS tran_id, l.allNames AS contributor_name,
       l.calculatedAmount AS amount, l.tran_day, CASE
         WHEN EXISTS (SELECT 1 FROM seen s WHERE s.filerNid = l.filerNid AND s.tran_day = l.tran_day AND s.name = l.name
                      AND s.calculatedAmount = l.calculatedAmount) THEN 'confirmed'
         WHEN EXISTS (SELECT 1 FROM owner_days o WHERE o.filer_nid = l.filerNid AND o.day = l.tran_day) THEN 'missing'
         ELSE 'pending' END AS status
FROM late l WHERE l.tran_day IS NOT NULL
