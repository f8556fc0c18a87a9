SELECT transaction.tranCode AS expn_code, transaction.tranDscr AS description, count(*) AS lines
FROM v2_transactions WHERE transaction IS NOT NULL AND calTransactionType = 'F460E' GROUP BY 1, 2
