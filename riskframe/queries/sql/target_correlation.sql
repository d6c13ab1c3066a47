-- uses: numeric_values, numeric_columns
SELECT column_name, count(x) AS n_rows,
       if(min(x) < max(x) AND min(fraude) < max(fraude), corr(x, fraude), NULL) AS pearson
FROM numeric_columns LEFT JOIN numeric_values USING (column_name) GROUP BY ALL
