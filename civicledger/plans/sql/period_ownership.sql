-- include: _ownership
SELECT filer_nid, filing_nid, min(day) AS lo, max(day) AS hi
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY filer_nid, filing_nid ORDER BY day) AS INTEGER) AS grp
      FROM owner_days)
GROUP BY filer_nid, filing_nid, grp
