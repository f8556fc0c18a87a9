SELECT f.filerNid AS filer_nid, f.registrations['CA SOS'] AS sos_id, c.filings
FROM v2_filers f
JOIN (SELECT filerMeta.filerId AS filer_nid, count(DISTINCT filingNid) AS filings FROM v2_filings GROUP BY 1) c
  ON c.filer_nid = f.filerNid
WHERE f.registrations['CA SOS'] IS NULL
   OR f.registrations['CA SOS'] NOT IN (SELECT sos_id FROM roster WHERE sos_id IS NOT NULL)
