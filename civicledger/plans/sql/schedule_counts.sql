SELECT count(*) FILTER (WHERE calTransactionType = 'F460A') AS f460a,
       count(*) FILTER (WHERE calTransactionType = 'F460E') AS f460e, count(*) AS total
FROM v2_transactions
