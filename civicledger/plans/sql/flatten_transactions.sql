-- include: _raw_source
-- include: _flat_lines
SELECT * FROM flat_lines
