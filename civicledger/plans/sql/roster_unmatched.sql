SELECT sos_id, filer_name, candidate, election_year FROM roster r
WHERE NOT EXISTS (SELECT 1 FROM v2_filers f WHERE f.registrations['CA SOS'] = r.sos_id)
