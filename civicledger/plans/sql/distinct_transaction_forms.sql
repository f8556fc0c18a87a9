SELECT calTransactionType AS form, count(*) AS lines FROM v2_transactions GROUP BY 1
