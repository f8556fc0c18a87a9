SELECT *, CAST(year(try_strptime(substr(calculated_Date, 1, 10), '%Y-%m-%d')) AS INTEGER) AS year
FROM v1_transactions
