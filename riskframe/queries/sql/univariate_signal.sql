-- uses: numeric_values
WITH ranked AS (
    SELECT *, avg(fraude) OVER (PARTITION BY column_name ORDER BY x DESC) AS precision_here
    FROM numeric_values
)
SELECT column_name, count(*) AS n_rows, avg(precision_here) FILTER (fraude = 1) AS average_precision,
       average_precision / (SELECT avg(fraude) FROM payments) AS lift
FROM ranked GROUP BY column_name HAVING count(DISTINCT fraude) = 2
