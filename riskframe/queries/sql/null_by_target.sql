-- uses: feature_texts
SELECT column_name, avg((x IS NULL)::INT) FILTER (fraude = 0) AS null_share_legitimate,
       avg((x IS NULL)::INT) FILTER (fraude = 1) AS null_share_fraud,
       abs(null_share_legitimate - null_share_fraud) AS gap
FROM feature_texts GROUP BY column_name
