-- uses: split_payments, train_payments
WITH markets AS (
    SELECT DISTINCT coalesce(g, '__missing__') AS market, dense_rank() OVER (ORDER BY market) AS place
    FROM train_payments
),
products AS (SELECT DISTINCT j, dense_rank() OVER (ORDER BY j) AS place FROM train_payments)
SELECT payment_id, coalesce(markets.place, 0) - 1 AS g_code, coalesce(products.place, 0) - 1 AS j_code
FROM split_payments
LEFT JOIN markets ON market = coalesce(g, '__missing__')
LEFT JOIN products USING (j)
