-- include: _published
, keyed AS (
  SELECT *, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
              lower(regexp_replace(regexp_replace(contributor_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                                   '[\s\p{Z}]+', ' ', 'g')),
              'ß', 'ss'), 'ẞ', 'ss'), 'ς', 'σ'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'),
              'ﬅ', 'st'), 'ﬆ', 'st') AS contributor
  FROM contributions
  WHERE contributor_name IS NOT NULL AND zip_code IS NOT NULL AND filer_id IS NOT NULL AND tran_id IS NOT NULL
)
SELECT contributor, zip_code, count(DISTINCT filer_id) AS committees, count(*) AS contributions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM keyed GROUP BY 1, 2 HAVING count(DISTINCT filer_id) >= 2
