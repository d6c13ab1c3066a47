-- uses: input_weights
SELECT run_id, source_variable, count(*) AS n_features, sum(magnitude) AS importance,
       100 * importance / nullif(sum(importance) OVER (PARTITION BY run_id), 0) AS importance_pct,
       first(coefficient ORDER BY abs(coefficient) DESC, feature) AS dominant_coefficient,
       row_number() OVER (PARTITION BY run_id ORDER BY round(importance, 9) DESC, source_variable)::INT
           AS place
FROM input_weights GROUP BY run_id, source_variable QUALIFY place <= 20
