-- uses: numeric_features
SELECT payment_id, column_name,
       coalesce(x, median(x) FILTER (dataset_type = 'TRAIN') OVER (PARTITION BY column_name), 0)
           AS median_filled,
       coalesce(x, 0) AS zero_filled, (x IS NULL)::INT AS was_missing
FROM numeric_features WHERE column_name IN ('b', 'c', 'd', 'm')
