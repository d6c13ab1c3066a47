SELECT fecha::DATE - days_back AS window_start, window_start + 7 AS window_end,
       coalesce(g, '__missing__') AS market, count(*) AS n_rows, count(*) FILTER (fraude = 1) AS n_frauds,
       avg(fraude) AS fraud_rate, n_rows >= 50 AS supported
FROM (SELECT DISTINCT * FROM payments), (SELECT unnest(range(7))::INT AS days_back)
GROUP BY window_start, market
