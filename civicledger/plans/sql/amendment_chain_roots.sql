WITH RECURSIVE nodes AS (
  SELECT id, any_value(amendedFilingId) AS parent_ref FROM v1_filings GROUP BY id
), walk(start, cur, depth, visited, finished, root, dangling) AS (
  SELECT id, id, 0, [id], false, CAST(NULL AS VARCHAR), false FROM nodes
  UNION ALL
  SELECT w.start,
         n.parent_ref,
         w.depth + CASE WHEN n.parent_ref IS NOT NULL AND n.parent_ref IN (SELECT id FROM nodes) THEN 1 ELSE 0 END,
         list_append(w.visited, n.parent_ref),
         n.parent_ref IS NULL OR n.parent_ref NOT IN (SELECT id FROM nodes) OR list_contains(w.visited, n.parent_ref),
         CASE WHEN n.parent_ref IS NULL OR n.parent_ref NOT IN (SELECT id FROM nodes) THEN w.cur END,
         n.parent_ref IS NOT NULL AND n.parent_ref NOT IN (SELECT id FROM nodes)
  FROM walk w JOIN nodes n ON n.id = w.cur
  WHERE NOT w.finished
)
SELECT start AS id, root AS root_id, CAST(depth AS INTEGER) AS depth, dangling
FROM walk WHERE finished
