-- include: _periodic
, filed AS (
  SELECT DISTINCT filingNid AS filing_nid,
         CAST(try_strptime(substr(filingMeta.legalFilingDate, 1, 10), '%Y-%m-%d') AS DATE) AS filed_on
  FROM v2_filings
), by_end AS (
  SELECT report_period_end, min(filing_deadline) AS deadline FROM deadlines GROUP BY 1
)
SELECT p.filer_nid, p.filing_nid, p.thru_date, d.deadline, f.filed_on,
       CASE WHEN f.filed_on - d.deadline IS NOT NULL THEN CAST(greatest(f.filed_on - d.deadline, 0) AS INTEGER) END AS days_late,
       CASE WHEN d.deadline IS NOT NULL THEN f.filed_on - d.deadline <= 0 END AS on_time
FROM periodic p
JOIN filed f ON f.filing_nid = p.filing_nid
LEFT JOIN by_end d ON d.report_period_end = p.thru_date
