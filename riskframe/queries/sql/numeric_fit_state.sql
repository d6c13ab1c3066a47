-- uses: numeric_features
WITH filled AS (
    SELECT column_name, x, coalesce(median(x) OVER (PARTITION BY column_name), 0) AS fill_value
    FROM numeric_features WHERE dataset_type = 'TRAIN'
),
bounds AS (
    SELECT column_name, quantile_cont(coalesce(x, fill_value), 0.01) AS clip_low,
           quantile_cont(coalesce(x, fill_value), 0.99) AS clip_high
    FROM filled GROUP BY ALL
),
shaped AS (
    SELECT *, least(greatest(coalesce(x, fill_value), clip_low), clip_high) AS clipped,
           if(column_name = 'monto', ln(1 + greatest(clipped, 0)), clipped) AS y
    FROM filled JOIN bounds USING (column_name)
)
SELECT column_name, count(*) - count(x) AS n_missing, fill_value, clip_low, clip_high,
       median(y) AS centre,
       coalesce(nullif(quantile_cont(y, 0.75) - quantile_cont(y, 0.25), 0), 1) AS spread
FROM shaped GROUP BY ALL
