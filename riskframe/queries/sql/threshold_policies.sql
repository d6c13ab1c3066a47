-- uses: threshold_table
WITH chosen AS (
    SELECT run_id, epoch,
           first(threshold ORDER BY fp + fn, threshold) AS cost_based,
           coalesce(first(threshold ORDER BY recall DESC, threshold) FILTER (fpr <= 0.05), 0.99)
               AS recall_at_fpr,
           coalesce(first(threshold ORDER BY recall DESC, threshold) FILTER (precision_rate >= 0.5), 0.01)
               AS recall_at_precision,
           first(threshold ORDER BY f1 DESC, threshold) AS default_argmax_f1
    FROM threshold_table GROUP BY ALL
)
SELECT run_id, epoch, policy, threshold, precision_rate, recall, fpr, f1
FROM (UNPIVOT chosen ON COLUMNS(* EXCLUDE (run_id, epoch)) INTO NAME policy VALUE threshold)
JOIN threshold_table USING (run_id, epoch, threshold)
