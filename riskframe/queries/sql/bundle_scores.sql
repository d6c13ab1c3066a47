-- uses: bundle_inputs
-- The trees walked one level at a time, then the frozen calibrator.
WITH vectors AS (SELECT origin, id, list(feature_value ORDER BY feature) AS x FROM bundle_inputs GROUP BY ALL),
trees AS (
    SELECT *, [list_position(names, name) FOR name IN node_features] AS slot
    FROM bundle_trees, (SELECT list(feature ORDER BY feature) AS names FROM bundle_features)
),
walked AS (
    SELECT origin, id, 2 + (x[slot[1]] > node_cuts[1])::INT AS second,
           2 * second + (x[slot[second]] > node_cuts[second])::INT AS third,
           leaf_margins[2 * third + (x[slot[third]] > node_cuts[third])::INT - 7] AS margin
    FROM vectors, trees
)
SELECT origin, id, 1 / (1 + exp(-sum(margin))) AS raw_score,
       1 / (1 + exp(5.7 - 6 * raw_score)) AS fraud_probability, fraud_probability >= 0.2 AS decision
FROM walked GROUP BY origin, id
