-- include: _published
SELECT tran_id, filing_id, contributor_name, amount, receipt_date, (SELECT count(*) FROM contributions) AS total_rows
FROM contributions
ORDER BY filing_id NULLS LAST, tran_id NULLS LAST, receipt_date NULLS LAST, amount NULLS LAST,
         filer_id NULLS LAST, filer_name NULLS LAST, committee_name NULLS LAST, contributor_name NULLS LAST,
         contributor_type NULLS LAST, contributor_category NULLS LAST, contributor_address NULLS LAST,
         contributor_location NULLS LAST, contributor_region NULLS LAST, city NULLS LAST, state NULLS LAST,
         zip_code NULLS LAST, election_year NULLS LAST, office NULLS LAST, jurisdiction NULLS LAST, party NULLS LAST
LIMIT 5
