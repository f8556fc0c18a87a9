-- include: _periodic
SELECT filer_nid, filing_nid,
       CAST(row_number() OVER (PARTITION BY filer_nid
            ORDER BY filed_at DESC NULLS LAST, amendment_sequence DESC NULLS LAST, filing_nid DESC) AS INTEGER) AS priority
FROM periodic
