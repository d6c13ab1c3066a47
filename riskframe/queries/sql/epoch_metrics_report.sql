-- uses: ranking_metrics, reliability_table, metrics_by_threshold
WITH losses AS (
    SELECT run_id, epoch, split, avg(-(y_true * ln(p) + (1 - y_true) * ln(1 - p))) AS log_loss,
           avg((y_score - y_true) ** 2) AS brier
    FROM (SELECT *, least(greatest(y_score, 1e-7), 1 - 1e-7) AS p FROM run_scores) GROUP BY ALL
),
calibration AS (
    SELECT run_id, epoch, split, sum(n_rows * abs(mean_predicted - mean_observed)) / sum(n_rows) AS ece
    FROM reliability_table GROUP BY ALL
)
SELECT run_id, epoch, split, average_precision, roc_auc, ks, log_loss, brier, ece, tp, fp, tn, fn,
       (tp + tn) / n_rows AS accuracy, list_avg([1 - fnr, specificity]) AS balanced_accuracy,
       if(roc_auc IS NULL, NULL, (tp * tn - fp * fn)
          / greatest(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 1)) AS mcc
FROM ranking_metrics
JOIN losses USING (run_id, epoch, split)
JOIN calibration USING (run_id, epoch, split)
JOIN metrics_by_threshold USING (run_id, epoch, split)
WHERE threshold = 0.5
