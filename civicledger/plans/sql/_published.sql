-- include: _reconciled
-- include: _flat_lines
typed_lines AS (
  SELECT fl.*, c.description AS expenditure_type
  FROM flat_lines fl LEFT JOIN expn_codes c ON c.expn_code = fl.expn_code
),
roster_rows AS (
  SELECT local_agency_id, sos_id AS filer_id, election_year, candidate, filer_name AS filer_name_local,
         "type" AS jurisdiction, contest AS office, "start" AS start_date, "end" AS end_date
  FROM roster
),
filer_rows AS (
  SELECT filerNid AS filer_nid, registrations['CA SOS'] AS filer_id
  FROM v2_filers WHERE registrations['CA SOS'] IS NOT NULL
),
filing_rows AS (
  SELECT filerMeta.filerId AS filer_nid, filingNid AS filing_nid,
         try_strptime(substr(calculatedDate, 1, 10), '%Y-%m-%d') AS filing_date,
         replace(specificationRef.name, 'FPPC', '') AS filing_form,
         filerMeta.commonName AS committee_name
  FROM v2_filings
),
ledger AS (
  SELECT r.local_agency_id, r.filer_id, r.election_year,
         regexp_replace(CASE WHEN r.jurisdiction = 'Candidate or Officeholder' THEN r.candidate
                             ELSE r.filer_name_local END, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS filer_name,
         r.filer_name_local, r.jurisdiction, r.office, r.start_date, r.end_date,
         f.filer_nid, g.filing_nid AS filing_id, g.filing_date, g.filing_form, g.committee_name,
         t.tran_id, t.contributor_name, t.contributor_type, t.contributor_category, t.contributor_address,
         t.city, t.state, t.zip_code, t.contributor_region, t.contributor_location, t.amount, t.receipt_date,
         t.expn_code, t.expenditure_description, t.form, t.party, t.expenditure_type
  FROM roster_rows r
  LEFT JOIN filer_rows f ON f.filer_id = r.filer_id
  LEFT JOIN filing_rows g ON g.filer_nid = f.filer_nid
  LEFT JOIN typed_lines t ON t.filing_nid = g.filing_nid
),
-- The registered jobs evaluate deadlines as of 2024-10-24.
cutoff AS (
  SELECT max(filing_deadline) AS cutoff FROM deadlines WHERE filing_deadline < DATE '2024-10-24'
),
regular AS (
  SELECT * FROM ledger
  WHERE form IN ('F460A', 'F460C') AND (end_date IS NULL OR receipt_date < CAST(end_date AS TIMESTAMP))
),
late AS (
  SELECT ledger.* FROM ledger, cutoff
  WHERE filing_form = '497' AND (cutoff.cutoff IS NULL OR filing_date >= CAST(cutoff.cutoff AS TIMESTAMP))
),
contributions AS (
  SELECT tran_id, filing_id, filer_id, filer_name, committee_name, contributor_name, contributor_type,
         contributor_category, contributor_address, contributor_location, contributor_region, city, state,
         zip_code, amount, receipt_date, election_year, office, jurisdiction, party
  FROM (SELECT * FROM regular UNION ALL SELECT * FROM late)
),
expenditures AS (
  SELECT filer_id, filer_name, contributor_name AS recipient_name, expenditure_type, expenditure_description,
         contributor_address AS recipient_address, contributor_location AS recipient_location, amount,
         receipt_date AS expenditure_date, election_year, office, jurisdiction, party,
         city, state, zip_code, committee_name, filing_id, tran_id
  FROM ledger WHERE form = 'F460E'
)
