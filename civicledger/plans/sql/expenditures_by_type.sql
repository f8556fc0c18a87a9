-- include: _published
SELECT filer_id, expenditure_type, count(tran_id) AS payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM expenditures GROUP BY 1, 2
