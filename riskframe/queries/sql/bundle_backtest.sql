-- uses: bundle_scores
SELECT fecha::DATE AS payment_date, count(*) AS n_rows, count(*) FILTER (fraude = 1) AS n_frauds,
       count(*) FILTER (NOT decision) AS n_approved,
       count(*) FILTER (NOT decision AND fraude = 1) AS n_frauds_approved,
       avg(fraud_probability) AS mean_probability, sum(if(decision, 0, earnings)) AS profit_total,
       sum(earnings) AS approve_all_profit
FROM (SELECT DISTINCT *, if(fraude = 1, -monto, 0.25 * monto) AS earnings FROM payments)
JOIN bundle_scores ON origin = 'payment' AND id = payment_id
GROUP BY ALL
