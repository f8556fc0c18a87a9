-- include: _ownership
SELECT filingNid, filerNid, allNames, calculatedAmount, calTransactionType, transaction, addresses
FROM marked WHERE kept
