SELECT transaction.tranId AS tran_id,
       CASE transaction.entityCd
         WHEN 'RCP' THEN 'Committee' WHEN 'COM' THEN 'Committee' WHEN 'IND' THEN 'Individual'
         WHEN 'OTH' THEN 'Business/Other' WHEN 'PTY' THEN 'Political Party'
         WHEN 'SCC' THEN 'Small Contributor Committee' END AS contributor_category
FROM v2_transactions WHERE transaction IS NOT NULL
