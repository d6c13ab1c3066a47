-- uses: split_payments
WITH marked AS (SELECT *, if(dataset_type = 'TRAIN', 1, NULL) AS in_train FROM split_payments)
SELECT payment_id, count(in_train) OVER (PARTITION BY coalesce(g, '__missing__')) AS g_count,
       g_count / greatest(count(in_train) OVER (), 1) AS g_frequency,
       count(in_train) OVER (PARTITION BY j) / greatest(count(in_train) OVER (), 1) AS j_frequency
FROM marked
