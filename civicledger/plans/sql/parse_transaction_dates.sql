SELECT transaction.tranId AS tran_id, transaction.tranDate AS raw,
       CAST(try_strptime(substr(transaction.tranDate, 1, 10), '%Y-%m-%d') AS DATE) AS tran_day,
       try_strptime(substr(transaction.tranDate, 1, 10), '%Y-%m-%d') AS receipt_date
FROM v2_transactions WHERE transaction IS NOT NULL
