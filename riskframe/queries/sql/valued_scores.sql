-- Logged scores with the amount and time of their payment, and what approving it earns.
SELECT run_scores.*, monto, fecha, monto::DECIMAL(28, 8) * if(y_true = 1, -1, 0.25) AS earnings
FROM run_scores JOIN (SELECT DISTINCT payment_id, monto, fecha FROM payments) USING (payment_id)
