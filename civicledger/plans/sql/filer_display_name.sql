SELECT sos_id, "type",
       regexp_replace(CASE WHEN "type" = 'Candidate or Officeholder' THEN candidate ELSE filer_name END,
                      '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS filer_name
FROM roster
