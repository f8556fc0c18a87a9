-- include: _raw_source
-- include: _flat_lines
SELECT tran_id, contributor_region FROM flat_lines
