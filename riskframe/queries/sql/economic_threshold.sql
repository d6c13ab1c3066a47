-- uses: economic_gain_curve
SELECT run_id, epoch, threshold, profit_total, n_approved, 0.2::DOUBLE AS theoretical_threshold,
       max(profit_total) FILTER (threshold = 0.2) OVER (PARTITION BY run_id, epoch) AS theoretical_profit,
       profit_total - theoretical_profit AS profit_gap
FROM economic_gain_curve
QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY profit_total DESC, threshold) = 1
