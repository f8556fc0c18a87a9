-- The 17 clean columns of each line of flatten_source.
clean_lines AS (
  SELECT transaction.tranId AS tran_id,
         filingNid AS filing_nid,
         allNames AS contributor_name,
         CASE WHEN transaction.entityCd = 'IND' THEN 'Individual' ELSE 'Organization' END AS contributor_type,
         CASE transaction.entityCd
           WHEN 'RCP' THEN 'Committee' WHEN 'COM' THEN 'Committee' WHEN 'IND' THEN 'Individual'
           WHEN 'OTH' THEN 'Business/Other' WHEN 'PTY' THEN 'Political Party'
           WHEN 'SCC' THEN 'Small Contributor Committee' END AS contributor_category,
         addresses[1] AS adr,
         CASE WHEN addresses[1].city IN ('OAKLAND', 'OakLand', 'Oaklalnd', 'Oaklannd', 'Okaland', 'oakland')
              THEN 'Oakland' ELSE addresses[1].city END AS canon_city,
         calculatedAmount AS amount,
         CAST(CAST(try_strptime(substr(transaction.tranDate, 1, 10), '%Y-%m-%d') AS DATE) AS TIMESTAMP) AS receipt_date,
         transaction.tranCode AS expn_code,
         coalesce(transaction.tranDscr, '') AS expenditure_description,
         calTransactionType AS form
  FROM flatten_source
),
flat_lines AS (
  SELECT tran_id, filing_nid, contributor_name, contributor_type, contributor_category,
         CASE WHEN adr IS NULL THEN ''
              WHEN street <> '' AND tail <> '' THEN street || ', ' || tail ELSE '' END AS contributor_address,
         CASE WHEN adr IS NULL THEN '' ELSE canon_city END AS city,
         CASE WHEN adr IS NULL THEN '' ELSE adr.state END AS state,
         CASE WHEN adr IS NULL THEN '' ELSE adr.zip END AS zip_code,
         CASE WHEN adr IS NULL THEN ''
              WHEN canon_city = 'Oakland' THEN 'In Oakland'
              WHEN adr.state = 'CA' THEN 'Other CA City' ELSE 'Out of State' END AS contributor_region,
         CAST(NULL AS VARCHAR) AS contributor_location,
         amount, receipt_date, expn_code, expenditure_description, form,
         CAST(NULL AS VARCHAR) AS party
  FROM (
    SELECT *,
           regexp_replace(coalesce(adr.line1, '') || ' ' || coalesce(adr.line2, ''),
                          '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS street,
           regexp_replace(coalesce(canon_city, '') || ' ' || coalesce(adr.state, '') || ' ' || coalesce(adr.zip, ''),
                          '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS tail
    FROM clean_lines
  )
)
