-- include: _periodic
-- Day-by-day ownership: each covered day goes to the newest covering filing.
covered_days AS (
  SELECT filer_nid, filing_nid, filed_at, amendment_sequence,
         CAST(unnest(generate_series(from_date, thru_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM periodic
  WHERE from_date <= thru_date
),
owner_days AS (
  SELECT filer_nid, filing_nid, day
  FROM covered_days
  QUALIFY row_number() OVER (
    PARTITION BY filer_nid, day
    ORDER BY filed_at DESC NULLS LAST, amendment_sequence DESC NULLS LAST, filing_nid DESC) = 1
),
lines AS (
  SELECT *, CAST(try_strptime(substr(transaction.tranDate, 1, 10), '%Y-%m-%d') AS DATE) AS tran_day
  FROM v2_transactions
  WHERE transaction IS NOT NULL
),
marked AS (
  SELECT l.*,
         (l.tran_day IS NULL OR l.transaction.recType IS NOT DISTINCT FROM 'S497' OR EXISTS (
            SELECT 1 FROM owner_days o WHERE o.filing_nid = l.filingNid AND o.day = l.tran_day)) AS kept
  FROM lines l
)
