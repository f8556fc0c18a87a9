-- include: _published
SELECT filer_id, count(DISTINCT contributor_name) AS contributors
FROM contributions WHERE filer_id IS NOT NULL AND contributor_name IS NOT NULL GROUP BY 1
