SELECT CAST(year(timezone('UTC', try_cast(filingDate AS TIMESTAMPTZ))) AS INTEGER) AS year, form,
       count(*) AS filings, count(*) FILTER (WHERE isEfiled) AS efiled
FROM v1_filings
WHERE id NOT IN (SELECT amendedFilingId FROM v1_filings WHERE amendedFilingId IS NOT NULL)
GROUP BY 1, 2
