-- include: _published
, totals AS (
  SELECT filer_id, contributor_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
         count(*) AS contributions
  FROM contributions WHERE tran_id IS NOT NULL AND contributor_name IS NOT NULL GROUP BY 1, 2
)
SELECT filer_id, rank, contributor_name, total_amount, contributions FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY filer_id ORDER BY total_amount DESC,
                 contributor_name ASC) AS INTEGER) AS rank FROM totals)
WHERE rank <= 10
