-- uses: feature_texts
SELECT column_name, count(DISTINCT x) AS n_distinct,
       CASE WHEN n_distinct >= 0.9 * count(*) THEN 'id_like' WHEN n_distinct >= 100 THEN 'high'
            WHEN n_distinct >= 5 THEN 'categorical' ELSE 'small' END AS cardinality_class
FROM feature_texts GROUP BY column_name
