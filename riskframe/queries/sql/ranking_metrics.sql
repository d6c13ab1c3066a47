WITH ranked AS (
    SELECT *, avg(y_true) OVER downwards AS precision_here,
           sum(y_true) OVER downwards / sum(y_true) OVER whole
               - sum(1 - y_true) OVER downwards / sum(1 - y_true) OVER whole AS separation,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM run_scores
    WINDOW whole AS (PARTITION BY run_id, epoch, split),
           upwards AS (PARTITION BY run_id, epoch, split ORDER BY y_score),
           downwards AS (PARTITION BY run_id, epoch, split ORDER BY y_score DESC)
)
SELECT run_id, epoch, split, count(*) AS n_rows, count(*) FILTER (y_true = 1) AS n_frauds,
       if(n_frauds < n_rows, avg(precision_here) FILTER (y_true = 1), NULL) AS average_precision,
       (avg(mid_rank) FILTER (y_true = 1) - (n_frauds + 1) / 2) / nullif(n_rows - n_frauds, 0) AS roc_auc,
       2 * roc_auc - 1 AS gini, if(roc_auc IS NULL, NULL, max(separation)) AS ks
FROM ranked GROUP BY run_id, epoch, split
