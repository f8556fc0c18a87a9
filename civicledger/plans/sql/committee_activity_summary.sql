-- include: _published
, listed AS (
  SELECT DISTINCT g.filing_nid, r.filer_id, r.election_year, r.end_date, g.filing_form, g.filing_date
  FROM roster_rows r JOIN filer_rows f USING (filer_id) JOIN filing_rows g USING (filer_nid)
), once AS (
  SELECT DISTINCT filingNid, filerNid, allNames, calculatedAmount, calTransactionType, transaction, addresses FROM reconciled
), numbered AS (
  SELECT row_number() OVER () AS n, filingNid AS filing_nid, calTransactionType AS form, calculatedAmount AS amount,
         try_strptime(substr(transaction.tranDate, 1, 10), '%Y-%m-%d') AS receipt_date
  FROM once
), per_line AS (
  SELECT l.filer_id, l.election_year, n, any_value(amount) AS amount,
         bool_or(coalesce(form IN ('F460A', 'F460C') AND (end_date IS NULL OR receipt_date < end_date), false)
                 OR coalesce(filing_form = '497' AND (cutoff IS NULL OR filing_date >= cutoff), false)) AS received,
         bool_or(coalesce(form = 'F460E', false)) AS spent
  FROM numbered JOIN listed l USING (filing_nid), cutoff
  GROUP BY 1, 2, 3
)
SELECT filer_id, election_year, count(*) FILTER (received) AS contributions,
       CAST(coalesce(sum(amount) FILTER (received), 0) AS DECIMAL(28,2)) AS received,
       count(*) FILTER (spent) AS payments,
       CAST(coalesce(sum(amount) FILTER (spent), 0) AS DECIMAL(28,2)) AS spent,
       CAST(coalesce(sum(amount) FILTER (received), 0) - coalesce(sum(amount) FILTER (spent), 0) AS DECIMAL(28,2)) AS net
FROM per_line WHERE received OR spent GROUP BY 1, 2
