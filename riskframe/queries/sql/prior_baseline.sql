-- uses: split_payments, train_payments
WITH classes AS (SELECT count(*) AS total, count(*) FILTER (fraude = 1) AS frauds FROM train_payments)
SELECT payment_id, dataset_type, fraude, frauds / nullif(total, 0) AS probability,
       if(dataset_type = 'TRAIN', total / 2 / if(fraude = 1, frauds, total - frauds), NULL)
           AS balanced_weight,
       if(dataset_type = 'TRAIN', if(fraude = 1, greatest(total - frauds, 1) / frauds, 1), NULL)
           AS ratio_weight
FROM split_payments, classes
