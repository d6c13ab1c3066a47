-- uses: valued_scores, economic_threshold
WITH decided AS (
    SELECT valued_scores.*, threshold, (y_score < threshold)::INT AS approved
    FROM valued_scores JOIN economic_threshold USING (run_id, epoch) WHERE split IN ('valid', 'test')
)
SELECT run_id, epoch, split, threshold, count(*) AS n_rows, avg(approved) AS approved_rate,
       sum(approved * monto) AS approved_amount, sum(approved * y_true * monto) AS fraud_approved_amount,
       sum(if(approved, earnings, 0))::DOUBLE AS profit_total, profit_total / n_rows AS profit_per_transaction,
       sum(earnings)::DOUBLE AS approve_all_profit, profit_total - approve_all_profit AS uplift
FROM decided GROUP BY run_id, epoch, split, threshold
