SELECT * FROM v2_filings WHERE specificationRef.name = 'FPPC460'
