-- include: _published
, daily AS (
  SELECT filer_id, CAST(receipt_date AS DATE) AS day, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
  FROM contributions
  WHERE filer_id IS NOT NULL AND receipt_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(sum(amount) OVER (PARTITION BY filer_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS DECIMAL(28,2)) AS running_amount
FROM daily
