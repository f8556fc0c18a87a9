-- include: _published
SELECT filer_id, contributor_type, contributor_category, count(*) AS contributions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM contributions WHERE tran_id IS NOT NULL GROUP BY 1, 2, 3
