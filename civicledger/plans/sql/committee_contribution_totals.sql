-- include: _published
SELECT filer_id, election_year, count(tran_id) AS contributions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       min(receipt_date) AS first_receipt, max(receipt_date) AS last_receipt
FROM contributions GROUP BY filer_id, election_year
