-- include: _published
SELECT tran_id, filing_id, filer_id, filer_name, committee_name, contributor_name, contributor_type,
       contributor_category, contributor_address, contributor_location, contributor_region, city, state,
       zip_code, amount, receipt_date, election_year, office, jurisdiction, party
FROM late
