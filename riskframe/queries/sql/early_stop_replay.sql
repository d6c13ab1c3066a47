-- uses: history_flatten
WITH epochs AS (
    SELECT run_id, try_cast(epoch AS BIGINT) AS epoch, metric_value FROM history_flatten
    WHERE metric = 'valid.average_precision' AND metric_value IS NOT NULL AND epoch <> 'final'
),
replayed AS (
    SELECT run_id, now.epoch, first(past.epoch ORDER BY past.metric_value DESC, past.epoch) AS best_epoch,
           max(past.metric_value) AS best_average_precision
    FROM epochs AS now JOIN epochs AS past USING (run_id) WHERE past.epoch <= now.epoch GROUP BY ALL
)
SELECT run_id, count(*) OVER (PARTITION BY run_id) AS n_epochs, epoch - best_epoch >= 10 AS stopped,
       epoch AS stop_epoch, best_epoch, best_average_precision
FROM replayed
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY stopped DESC, if(stopped, epoch, -epoch)) = 1
