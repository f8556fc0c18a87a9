SELECT transaction.tranId AS tran_id,
       CASE WHEN transaction.entityCd = 'IND' THEN 'Individual' ELSE 'Organization' END AS contributor_type
FROM v2_transactions WHERE transaction IS NOT NULL
