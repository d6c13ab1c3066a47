-- uses: numeric_values, numeric_columns
WITH pairs AS (
    SELECT l.column_name AS first_column, r.column_name AS second_column
    FROM numeric_columns AS l JOIN numeric_columns AS r ON l.column_name < r.column_name
),
complete AS (
    SELECT l.column_name AS first_column, r.column_name AS second_column, l.x, r.x AS y
    FROM numeric_values AS l JOIN numeric_values AS r USING (row_no) WHERE l.column_name < r.column_name
),
ranked AS (
    SELECT first_column, second_column,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x, (rank() OVER by_y + count(*) OVER by_y) / 2 AS y
    FROM complete
    WINDOW by_x AS (PARTITION BY first_column, second_column ORDER BY x),
           by_y AS (PARTITION BY first_column, second_column ORDER BY y)
)
SELECT first_column, second_column, count(x) AS n_rows,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rho,
       coalesce(abs(rho) >= 0.7, false) AS redundant,
       row_number() OVER (ORDER BY round(abs(rho), 9) DESC, first_column, second_column)::INT AS place
FROM pairs LEFT JOIN ranked USING (first_column, second_column)
GROUP BY first_column, second_column
