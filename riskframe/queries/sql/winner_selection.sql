-- uses: best_epochs
SELECT run_id, model, model_version, hyperparameters_version, feature_version, best_epoch,
       valid_average_precision, figures['valid.roc_auc'] AS valid_roc_auc,
       figures['valid.brier'] AS valid_brier,
       row_number() OVER (ORDER BY valid_average_precision DESC, run_id) AS place, place = 1 AS is_winner
FROM best_epochs
