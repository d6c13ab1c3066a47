SELECT run_id, epoch, split,
       len([step FOR step IN range(1, 10) IF step * 0.1::DOUBLE <= y_score])::INT AS bin_no,
       count(*) AS n_rows, avg(y_score) AS mean_predicted, avg(y_true) AS mean_observed
FROM run_scores GROUP BY ALL
