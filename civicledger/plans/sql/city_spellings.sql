-- Every pair of places is compared; pointers are followed one by one.
SELECT city, lines, canonical, canonical = CASE WHEN city IN ('OAKLAND', 'OakLand', 'Oaklalnd', 'Oaklannd', 'Okaland', 'oakland')
                                                THEN 'Oakland' ELSE city END AS known
FROM (
  WITH RECURSIVE written AS (
    SELECT city, count(*) AS lines FROM (SELECT addresses[1].city AS city FROM v2_transactions) GROUP BY city
  ),
  cities AS (
    SELECT city, lines, lower(regexp_replace(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS place
    FROM written WHERE place <> ''
  ),
  places AS (
    SELECT place, CAST(sum(lines) AS BIGINT) AS n, first(city ORDER BY lines DESC, city) AS spelling FROM cities GROUP BY place
  ),
  pointers AS (
    SELECT a.place, b.place AS other FROM places a JOIN places b ON b.n > a.n AND damerau_levenshtein(a.place, b.place) = 1
    QUALIFY row_number() OVER (PARTITION BY a.place ORDER BY b.n DESC, b.place) = 1
  ),
  ends AS (
    SELECT place, place AS stands_for FROM places WHERE place NOT IN (SELECT place FROM pointers)
    UNION ALL
    SELECT p.place, e.stands_for FROM pointers p JOIN ends e ON p.other = e.place
  )
  SELECT city, lines, spelling AS canonical
  FROM cities JOIN ends USING (place) JOIN (SELECT place AS stands_for, spelling FROM places) USING (stands_for)
)
