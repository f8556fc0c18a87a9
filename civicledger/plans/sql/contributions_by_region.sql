-- include: _published
, per AS (
  SELECT filer_id, contributor_region, count(*) AS contributions,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM contributions WHERE tran_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(total_amount) OVER (PARTITION BY filer_id) <> 0
               THEN CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY filer_id) AS DOUBLE) END AS share
FROM per
