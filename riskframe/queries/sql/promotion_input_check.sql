SELECT run_id, epoch, split, count(*) AS n_rows, count(*) - count(fraude) AS n_unmatched,
       count(*) FILTER (fraude <> y_true) AS n_label_mismatch,
       count(fraude) FILTER (monto IS NULL OR NOT isfinite(monto) OR monto < 0) AS n_bad_amount,
       n_unmatched + n_label_mismatch + n_bad_amount = 0 AS passed
FROM run_scores LEFT JOIN (SELECT DISTINCT payment_id, fraude, monto FROM payments) USING (payment_id)
GROUP BY run_id, epoch, split
