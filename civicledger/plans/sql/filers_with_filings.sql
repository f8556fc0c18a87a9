SELECT * FROM v2_filers f WHERE EXISTS (SELECT 1 FROM v2_filings g WHERE g.filerMeta.filerId = f.filerNid)
