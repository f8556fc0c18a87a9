-- include: _periodic
, days AS (
  SELECT DISTINCT filer_nid, CAST(unnest(generate_series(from_date, thru_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM periodic WHERE from_date <= thru_date
), span AS (
  SELECT filer_nid, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM days GROUP BY filer_nid
), uncovered AS (
  SELECT s.filer_nid, s.day FROM span s ANTI JOIN days d ON d.filer_nid IS NOT DISTINCT FROM s.filer_nid AND d.day = s.day
)
SELECT filer_nid, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY filer_nid ORDER BY day) AS INTEGER) AS grp FROM uncovered)
GROUP BY filer_nid, grp
