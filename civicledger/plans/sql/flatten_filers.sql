SELECT filerNid AS filer_nid, registrations['CA SOS'] AS filer_id FROM v2_filers
WHERE registrations['CA SOS'] IS NOT NULL
