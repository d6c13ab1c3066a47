WITH days AS (
    SELECT unnest(generate_series(min(fecha)::DATE, max(fecha)::DATE, INTERVAL 1 DAY))::DATE AS payment_date
    FROM payments
)
SELECT payment_date, count(fraude) AS n_rows, count(*) FILTER (fraude = 1) AS n_frauds,
       avg(fraude) AS fraud_rate, sqrt(fraud_rate * (1 - fraud_rate) / n_rows) AS std_error,
       if(count(fraud_rate) OVER recent >= 3, avg(fraud_rate) OVER recent, NULL) AS rolling_rate
FROM days LEFT JOIN payments ON fecha::DATE = payment_date
GROUP BY payment_date
WINDOW recent AS (ORDER BY payment_date ROWS 6 PRECEDING)
