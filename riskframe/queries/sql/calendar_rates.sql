WITH slots AS (
    SELECT 'hour' AS unit, unnest(range(24))::INT AS slot
    UNION ALL SELECT 'weekday', unnest(range(7))::INT
)
SELECT unit, slot, count(fraude) AS n_rows, avg(fraude) AS fraud_rate,
       1.96 * sqrt(fraud_rate * (1 - fraud_rate) / n_rows) AS margin,
       n_rows > 0 AND row_number() OVER (PARTITION BY unit ORDER BY fraud_rate DESC, slot) = 1 AS is_highest,
       n_rows > 0 AND row_number() OVER (PARTITION BY unit ORDER BY fraud_rate, slot) = 1 AS is_lowest
FROM slots LEFT JOIN payments ON slot = if(unit = 'hour', hour(fecha), isodow(fecha) - 1)
GROUP BY unit, slot
