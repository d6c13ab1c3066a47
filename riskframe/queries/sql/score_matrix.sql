-- uses: bundle_scores, split_payments
SELECT payment_id, dataset_type, raw_score, fraud_probability
FROM split_payments JOIN bundle_scores ON origin = 'payment' AND id = payment_id
