-- include: _published
, totals AS (
  SELECT filer_id, recipient_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
         count(*) AS payments
  FROM expenditures WHERE tran_id IS NOT NULL AND recipient_name IS NOT NULL GROUP BY 1, 2
)
SELECT filer_id, rank, recipient_name, total_amount, payments FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY filer_id ORDER BY total_amount DESC,
                 recipient_name ASC) AS INTEGER) AS rank FROM totals)
WHERE rank <= 10
