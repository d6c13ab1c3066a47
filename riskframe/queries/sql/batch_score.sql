-- uses: bundle_scores
SELECT id AS request_id, raw_score, fraud_probability, 0.2::DOUBLE AS threshold, decision
FROM bundle_scores WHERE origin = 'request'
