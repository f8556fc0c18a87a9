SELECT filingNid, filerNid, allNames, calculatedAmount, calTransactionType FROM v2_transactions
WHERE transaction IS NULL
