SELECT fecha::DATE AS payment_date, count(*) AS n_rows, count(*) FILTER (fraude = 1) AS n_frauds,
       avg(fraude) AS fraud_rate, sqrt(fraud_rate * (1 - fraud_rate) / n_rows) AS std_error
FROM (SELECT DISTINCT * FROM payments) GROUP BY payment_date
