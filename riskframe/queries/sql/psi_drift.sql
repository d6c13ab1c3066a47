-- uses: numeric_values, numeric_columns
WITH halves AS (
    SELECT *, epoch_us(fecha) < (SELECT median(epoch_us(fecha)) FROM payments) AS early
    FROM numeric_values
),
sorted AS (SELECT column_name, list(x ORDER BY x) AS xs FROM halves WHERE early GROUP BY ALL),
deciles AS (
    SELECT column_name,
           list_sort(list_distinct(
               [xs[p // 10 + 1] + p % 10 / 10 * (xs[(p + 9) // 10 + 1] - xs[p // 10 + 1])
                FOR p IN [step * (len(xs) - 1) FOR step IN range(11)]]))[2:-2] AS edges
    FROM sorted
),
shares AS (
    SELECT column_name, len([edge FOR edge IN edges IF edge <= x]) AS bin_no,
           count(*) FILTER (early) AS n_early, count(*) FILTER (NOT early) AS n_late,
           greatest(n_early / sum(n_early) OVER (PARTITION BY column_name), 1e-6) AS e,
           greatest(n_late / sum(n_late) OVER (PARTITION BY column_name), 1e-6) AS l
    FROM halves JOIN deciles USING (column_name) GROUP BY column_name, bin_no
)
SELECT column_name, if(sum(n_late) > 0, sum((l - e) * ln(l / e)), NULL) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate'
            WHEN psi >= 0.25 THEN 'severe' END AS band
FROM numeric_columns LEFT JOIN shares USING (column_name)
GROUP BY column_name
