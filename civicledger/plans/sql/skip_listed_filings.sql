SELECT * FROM v2_transactions
