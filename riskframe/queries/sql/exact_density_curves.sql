-- uses: trimmed_values
-- The kernel density from every single value; the query pools close values first.
WITH axes AS (
    SELECT column_name, log_scale, min(t) AS lo, max(t) AS hi, count(*) ** -0.2 * stddev_samp(t) AS h
    FROM trimmed_values WHERE kept GROUP BY ALL HAVING lo < hi
),
points AS (
    SELECT *, lo + point_no * (hi - lo) / 239 AS u, if(log_scale, 10 ** u, u) AS x
    FROM axes, (SELECT unnest(range(240))::INT AS point_no)
)
SELECT column_name, point_no, log_scale, x,
       avg(exp(-pow((u - t) / h, 2) / 2) / h) / sqrt(2 * pi()) / if(log_scale, x * ln(10), 1) AS density
FROM points JOIN trimmed_values USING (column_name, log_scale)
WHERE kept
GROUP BY column_name, point_no, log_scale, x
