SELECT filerMeta.filerId AS filer_nid, filingNid AS filing_nid,
       try_strptime(substr(calculatedDate, 1, 10), '%Y-%m-%d') AS filing_date,
       replace(specificationRef.name, 'FPPC', '') AS form, filerMeta.commonName AS committee_name
FROM v2_filings
