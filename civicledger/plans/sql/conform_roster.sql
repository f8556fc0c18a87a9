SELECT local_agency_id, sos_id AS filer_id, election_year, candidate AS filer_name, filer_name AS filer_name_local,
       "type" AS jurisdiction, contest AS office, "start" AS start_date, "end" AS end_date
FROM roster
