-- uses: numeric_features
WITH moments AS (
    SELECT column_name, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM numeric_features WHERE dataset_type = 'TRAIN' GROUP BY ALL
)
SELECT * FROM (
    SELECT payment_id, column_name, (x - mean) / deviation AS scaled
    FROM numeric_features LEFT JOIN moments USING (column_name)
) PIVOT (max(scaled) FOR column_name IN ('a', 'b', 'c', 'd', 'e', 'f', 'h', 'k', 'l', 'm', 'monto', 'score'))
