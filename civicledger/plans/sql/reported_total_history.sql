-- include: _periodic
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY filer_nid ORDER BY filed_at NULLS FIRST, amendment_sequence NULLS FIRST, filing_nid) AS age
  FROM periodic WHERE filer_nid IS NOT NULL
), once AS (
  SELECT DISTINCT * FROM v2_transactions WHERE transaction IS NOT NULL AND calTransactionType IN ('F460A', 'F460C')
), dated AS (
  SELECT r.filer_nid, r.age, r.from_date, r.thru_date, o.calculatedAmount AS amount,
         CASE WHEN transaction.recType IS DISTINCT FROM 'S497'
              THEN CAST(try_strptime(substr(transaction.tranDate, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM once o JOIN ranked r ON r.filing_nid = o.filingNid
), spans AS (
  -- A line counts from its filing up to the next one that covers its day.
  SELECT d.*, (SELECT min(n.age) FROM ranked n WHERE n.filer_nid = d.filer_nid AND n.age > d.age
               AND d.day BETWEEN n.from_date AND n.thru_date) AS until
  FROM dated d WHERE d.day IS NULL OR d.day BETWEEN d.from_date AND d.thru_date
), totals AS (
  SELECT f.filer_nid, f.filing_nid, f.filed_at, f.age, count(s.age) AS lines,
         CAST(coalesce(sum(s.amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM ranked f LEFT JOIN spans s ON s.filer_nid = f.filer_nid AND s.age <= f.age AND (s.until IS NULL OR s.until > f.age)
  GROUP BY 1, 2, 3, 4
)
SELECT filer_nid, filing_nid, filed_at, lines, total_amount,
       total_amount - coalesce(lag(total_amount) OVER (PARTITION BY filer_nid ORDER BY age), 0) AS change
FROM totals
