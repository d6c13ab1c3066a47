-- uses: numeric_values
-- The decile of every amount and upstream score, with equal edges merged.
WITH sorted AS (
    SELECT column_name, list(x ORDER BY x) AS xs
    FROM numeric_values WHERE column_name IN ('monto', 'score') GROUP BY ALL
),
deciles AS (
    SELECT column_name,
           list_sort(list_distinct(
               [xs[p // 10 + 1] + p % 10 / 10 * (xs[(p + 9) // 10 + 1] - xs[p // 10 + 1])
                FOR p IN [step * (len(xs) - 1) FOR step IN range(11)]])) AS edges
    FROM sorted
)
SELECT row_no, fraude, column_name, edges,
       greatest(len([edge FOR edge IN edges IF edge < x]), 1)::INT AS bin_no
FROM numeric_values JOIN deciles USING (column_name)
