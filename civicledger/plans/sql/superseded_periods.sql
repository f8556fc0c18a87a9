-- include: _periodic
SELECT filer_nid, filing_nid, from_date, thru_date,
       row_number() OVER (PARTITION BY filer_nid, from_date, thru_date
            ORDER BY filed_at DESC NULLS LAST, amendment_sequence DESC NULLS LAST, filing_nid DESC) > 1 AS superseded
FROM periodic
