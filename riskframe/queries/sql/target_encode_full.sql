-- uses: split_payments
WITH known AS (SELECT *, if(dataset_type = 'TRAIN', fraude, NULL) AS y FROM split_payments)
SELECT payment_id, count(y) OVER (PARTITION BY j) AS n_train,
       (coalesce(sum(y) OVER (PARTITION BY j), 0) + 10 * avg(y) OVER ()) / (n_train + 10) AS j_encoded
FROM known
