-- uses: split_payments
SELECT * FROM split_payments WHERE dataset_type = 'TRAIN'
