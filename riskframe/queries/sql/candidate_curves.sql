-- uses: run_comparison, ranking_metrics
SELECT DISTINCT model, run_id, y_score AS threshold,
       (sum(y_true) OVER downwards)::BIGINT AS tp, (sum(1 - y_true) OVER downwards)::BIGINT AS fp,
       tp / (tp + fp) AS precision_rate, tp / n_frauds AS recall, fp / (n_rows - n_frauds) AS fpr,
       average_precision, roc_auc
FROM run_scores JOIN ranking_metrics USING (run_id, epoch, split) JOIN run_comparison USING (run_id)
WHERE epoch = best_epoch AND split = 'valid' AND roc_auc IS NOT NULL
WINDOW downwards AS (PARTITION BY model ORDER BY y_score DESC)
