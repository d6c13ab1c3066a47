-- uses: epoch_records, history_flatten
-- Each usable run's best epoch, with a map of the figures logged there.
WITH epochs AS (
    SELECT run_id, epoch, map_from_entries(list((metric, metric_value))) AS figures
    FROM history_flatten GROUP BY ALL
)
SELECT runs.*, epoch AS best_epoch, figures, figures['valid.average_precision'] AS valid_average_precision,
       (SELECT count(*) FROM epoch_records WHERE run_id = runs.run_id) AS n_epochs,
       max(figures['cumulative_seconds']) OVER (PARTITION BY run_id) AS train_seconds
FROM runs JOIN epochs USING (run_id)
QUALIFY valid_average_precision IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY run_id ORDER BY valid_average_precision DESC, try_cast(epoch AS BIGINT))
