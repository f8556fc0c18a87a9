-- include: _published
SELECT filer_id, list(amount ORDER BY amount) AS amounts
FROM contributions WHERE filer_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1
