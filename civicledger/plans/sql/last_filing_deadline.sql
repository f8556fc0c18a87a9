-- The registered job evaluates deadlines as of 2024-10-24.
SELECT max(filing_deadline) AS cutoff FROM deadlines WHERE filing_deadline < DATE '2024-10-24'
