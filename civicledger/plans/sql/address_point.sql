SELECT transaction.tranId AS tran_id,
       CASE WHEN addresses[1] IS NOT NULL AND isfinite(try_cast(addresses[1].longitude AS DOUBLE))
                 AND isfinite(try_cast(addresses[1].latitude AS DOUBLE))
            THEN 'POINT (' || CAST(try_cast(addresses[1].longitude AS DOUBLE) AS VARCHAR) || ' '
                 || CAST(try_cast(addresses[1].latitude AS DOUBLE) AS VARCHAR) || ')'
            ELSE '' END AS location
FROM v2_transactions WHERE transaction IS NOT NULL
