SELECT t.transaction.tranId AS tran_id, t.filingNid AS filing_nid, t.transaction.tranCode AS expn_code,
       c.description AS expenditure_type
FROM v2_transactions t LEFT JOIN expn_codes c ON c.expn_code = t.transaction.tranCode
WHERE t.transaction IS NOT NULL
