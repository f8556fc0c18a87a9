-- include: _ownership
reconciled AS (
  SELECT filingNid, filerNid, allNames, calculatedAmount, calTransactionType, transaction, addresses
  FROM marked WHERE kept
),
flatten_source AS (SELECT * FROM reconciled)
