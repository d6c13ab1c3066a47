SELECT run_id, epoch, split, threshold,
       count(*) FILTER (y_score >= threshold AND y_true = 1) AS tp,
       count(*) FILTER (y_score >= threshold AND y_true = 0) AS fp,
       count(*) FILTER (y_score < threshold AND y_true = 0) AS tn,
       count(*) FILTER (y_score < threshold AND y_true = 1) AS fn,
       tp / greatest(tp + fp, 1) AS precision_rate, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, 5 * tp / greatest(5 * tp + fp + 4 * fn, 1) AS f2,
       tn / nullif(tn + fp, 0) AS specificity, fp / nullif(fp + tn, 0) AS fpr,
       fn / nullif(fn + tp, 0) AS fnr
FROM run_scores, (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9])::DOUBLE AS threshold)
GROUP BY run_id, epoch, split, threshold
