-- uses: split_payments
WITH marked AS (
    SELECT *, coalesce(g, '__missing__') AS market, if(dataset_type = 'TRAIN', 1, NULL) AS in_train
    FROM split_payments
),
levelled AS (
    SELECT payment_id, dataset_type,
           if(100 * count(in_train) OVER (PARTITION BY market) >= greatest(count(in_train) OVER (), 1),
              market, '__other__') AS g_level
    FROM marked
),
known AS (
    SELECT coalesce(list_sort(list(DISTINCT g_level)), []) AS levels
    FROM levelled WHERE dataset_type = 'TRAIN'
)
SELECT payment_id, g_level, if(list_contains(levels, g_level), 'g__' || g_level, NULL) AS feature_name,
       [(name = g_level)::INT FOR name IN levels] AS one_hot
FROM levelled, known
