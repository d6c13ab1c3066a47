-- uses: input_weights
SELECT run_id, feature, source_variable, magnitude AS importance,
       coalesce(100 * magnitude / nullif(sum(magnitude) OVER (PARTITION BY run_id), 0), 0)
           AS importance_pct,
       CASE WHEN coefficient >= 0 THEN 'positive' WHEN coefficient < 0 THEN 'negative' END AS direction,
       row_number() OVER (PARTITION BY run_id ORDER BY magnitude DESC, feature)::INT AS place
FROM input_weights QUALIFY place <= 20
