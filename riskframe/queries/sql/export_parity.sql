SELECT run_id, epoch, split, count(*) AS n_rows, max(gap) AS max_abs_diff,
       max(gap / greatest(abs(y_score), 1e-12)) AS max_rel_diff,
       count(*) FILTER (gap > 0.0001 + 0.001 * abs(export_score)) AS n_failed, n_failed = 0 AS passed
FROM (SELECT *, abs(y_score - export_score) AS gap FROM run_scores WHERE export_score IS NOT NULL)
GROUP BY run_id, epoch, split
