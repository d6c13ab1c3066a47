-- uses: valued_scores
WITH decided AS (
    SELECT *, (y_score < threshold)::INT AS approved
    FROM valued_scores, (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9])::DOUBLE AS threshold)
)
SELECT run_id, epoch, split, threshold, sum(approved)::BIGINT AS n_approved, avg(approved) AS approved_rate,
       sum(approved * monto) AS approved_amount, sum(approved * y_true * monto) AS fraud_approved_amount,
       sum(approved * (1 - y_true) * monto) AS legitimate_approved_amount,
       sum(if(approved, earnings, 0))::DOUBLE AS profit_total,
       profit_total / count(*) AS profit_per_transaction, sum(earnings)::DOUBLE AS approve_all_profit,
       profit_total - approve_all_profit AS uplift
FROM decided GROUP BY run_id, epoch, split, threshold
