-- uses: feature_texts
SELECT column_name, coalesce(x, 'missing') AS category, count(*) AS n_rows, avg(fraude) AS fraud_rate,
       fraud_rate > (SELECT avg(fraude) FROM payments) AS above_prevalence
FROM feature_texts WHERE column_name IN ('a', 'n', 'o', 'p') GROUP BY column_name, category
