SELECT filingNid AS filing_nid, replace(specificationRef.name, 'FPPC', '') AS form FROM v2_filings
