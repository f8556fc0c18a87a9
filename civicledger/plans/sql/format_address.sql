-- include: _raw_source
-- include: _flat_lines
SELECT tran_id, contributor_address, city, state, zip_code FROM flat_lines
