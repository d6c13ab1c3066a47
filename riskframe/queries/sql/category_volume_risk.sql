SELECT g, row_number() OVER (ORDER BY count(*) DESC, g)::INT AS place, count(*) AS n_rows,
       avg(fraude) AS fraud_rate, 1.96 * sqrt(fraud_rate * (1 - fraud_rate) / n_rows) AS margin,
       n_rows >= 50 AS supported, fraud_rate > (SELECT avg(fraude) FROM payments) AS above_prevalence
FROM payments WHERE g IS NOT NULL GROUP BY g QUALIFY place <= 15
