SELECT filingNid AS filing_nid, transaction.tranId AS tran_id, count(*) AS copies
FROM v2_transactions
GROUP BY filingNid, filerNid, allNames, calculatedAmount, calTransactionType, transaction, addresses
HAVING count(*) > 1
