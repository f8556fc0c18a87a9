-- Every roster row to repair is compared with every committee.
SELECT sos_id, local_agency_id, filer_name, filer_nid, evidence, likeness
FROM (
  WITH repairs AS (
    SELECT DISTINCT sos_id, local_agency_id, filer_name FROM roster r
    WHERE NOT EXISTS (SELECT 1 FROM v2_filers f WHERE f.registrations['CA SOS'] = r.sos_id)
  ),
  named AS (
    SELECT DISTINCT f.filerNid AS filer_nid, trim(g.filerMeta.strings['Registration_CA SOS']) AS id,
           list_distinct(list_filter(regexp_split_to_array(lower(g.filerMeta.commonName), '[\s\p{Z}]+'), lambda w: w <> '')) AS words
    FROM v2_filers f JOIN v2_filings g ON g.filerMeta.filerId = f.filerNid
  ),
  ids AS (
    SELECT 1 AS rank, filerNid AS filer_nid, trim(registrations['CA SOS']) AS id FROM v2_filers
    UNION SELECT 1, filer_nid, id FROM named
    UNION SELECT 2, filerNid, trim(registrations['Local Agency Id']) FROM v2_filers
  ),
  likely AS (
    SELECT r.*, n.filer_nid, max(len(list_intersect(words, own)) / len(list_distinct(list_concat(words, own)))) AS likeness
    FROM (SELECT *, list_distinct(list_filter(regexp_split_to_array(lower(filer_name), '[\s\p{Z}]+'), lambda w: w <> '')) AS own FROM repairs) r
    JOIN named n ON len(list_intersect(words, own)) > 0
    GROUP BY ALL
  ),
  found AS (
    SELECT r.*, i.filer_nid, i.rank, CAST(NULL AS DOUBLE) AS likeness
    FROM repairs r JOIN ids i ON i.id <> '' AND i.id = CASE i.rank WHEN 1 THEN trim(r.sos_id) ELSE trim(r.local_agency_id) END
    UNION ALL
    (SELECT sos_id, local_agency_id, filer_name, filer_nid, 3, likeness FROM likely WHERE likeness >= 0.5
     QUALIFY likeness = max(likeness) OVER (PARTITION BY sos_id, local_agency_id, filer_name))
  )
  SELECT r.sos_id, r.local_agency_id, r.filer_name, f.filer_nid, ['state_id', 'local_id', 'name'][f.rank] AS evidence, f.likeness
  FROM repairs r LEFT JOIN found f ON r.sos_id IS NOT DISTINCT FROM f.sos_id
    AND r.local_agency_id IS NOT DISTINCT FROM f.local_agency_id AND r.filer_name IS NOT DISTINCT FROM f.filer_name
  QUALIFY f.rank IS NOT DISTINCT FROM min(f.rank) OVER (PARTITION BY r.sos_id, r.local_agency_id, r.filer_name)
)
