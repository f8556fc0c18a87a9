SELECT transaction.tranId AS tran_id, addresses[1].city AS raw_city,
       CASE WHEN addresses[1].city IN ('OAKLAND', 'OakLand', 'Oaklalnd', 'Oaklannd', 'Okaland', 'oakland')
            THEN 'Oakland' ELSE addresses[1].city END AS city
FROM v2_transactions WHERE transaction IS NOT NULL
