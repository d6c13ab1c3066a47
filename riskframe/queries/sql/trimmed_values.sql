-- uses: numeric_values
-- Numeric values on their column's scale, and whether they lie within its 1% and 99% quantiles.
WITH shape AS (
    SELECT column_name, quantile_cont(x, 0.01) AS q_low, quantile_cont(x, 0.99) AS q_high,
           min(x) > 0 AND max(x) > 50 * median(x) AS log_scale
    FROM numeric_values GROUP BY ALL
)
SELECT column_name, fraude, log_scale, x BETWEEN q_low AND q_high AS kept,
       CASE WHEN log_scale THEN log10(x) ELSE x END AS t,
       CASE WHEN log_scale THEN log10(q_low) ELSE q_low END AS t_low,
       CASE WHEN log_scale THEN log10(q_high) ELSE q_high END AS t_high
FROM numeric_values JOIN shape USING (column_name)
