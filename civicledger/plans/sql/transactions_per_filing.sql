WITH ids AS (SELECT DISTINCT filingNid FROM v2_filings),
per AS (SELECT i.filingNid, count(t.filingNid) AS n FROM ids i LEFT JOIN v2_transactions t ON t.filingNid = i.filingNid
        GROUP BY i.filingNid)
SELECT count(*) AS filings, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines, CAST(avg(n) AS DOUBLE) AS mean_lines FROM per
