-- uses: best_epochs
WITH latest AS (
    SELECT * FROM best_epochs
    WHERE feature_version = 'v1' AND model_version = 'v1' AND hyperparameters_version = 'v2'
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY created_at DESC, run_id DESC) = 1
)
SELECT model, run_id, created_at, best_epoch, n_epochs, valid_average_precision,
       figures['valid.roc_auc'] AS valid_roc_auc, figures['valid.brier'] AS valid_brier,
       figures['valid.ece'] AS valid_ece, figures['valid.ks'] AS valid_ks,
       figures['train.average_precision'] AS train_average_precision,
       train_average_precision - valid_average_precision AS gap, train_seconds,
       row_number() OVER (ORDER BY valid_average_precision DESC, model)::INT AS place
FROM latest
