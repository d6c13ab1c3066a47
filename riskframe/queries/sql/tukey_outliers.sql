-- uses: numeric_values, numeric_columns
WITH quartiles AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM numeric_values GROUP BY ALL
),
marked AS (
    SELECT *, x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1) AS outlier,
           x < q1 - 3 * (q3 - q1) OR x > q3 + 3 * (q3 - q1) AS extreme
    FROM numeric_values JOIN quartiles USING (column_name)
)
SELECT column_name, q1, q3, count(*) FILTER (outlier) AS n_outliers,
       avg(outlier::INT) AS outlier_share, avg(extreme::INT) AS extreme_share,
       avg(fraude) FILTER (outlier) AS outlier_fraud_rate,
       outlier_fraud_rate / (SELECT nullif(avg(fraude), 0) FROM payments) AS lift
FROM numeric_columns LEFT JOIN marked USING (column_name)
GROUP BY column_name, q1, q3
