-- uses: request_validation, batch_score
SELECT request_id, received_at, if(accepted, 'scored', 'rejected') AS status, reason,
       fraud_probability, decision
FROM (SELECT DISTINCT request_id, received_at FROM score_requests)
JOIN request_validation USING (request_id)
LEFT JOIN batch_score USING (request_id)
