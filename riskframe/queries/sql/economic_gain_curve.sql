-- uses: valued_scores
WITH scored AS (SELECT * FROM valued_scores WHERE split = 'valid'),
candidates AS (SELECT DISTINCT run_id, epoch, unnest([y_score, 0, 0.2, 1]) AS threshold FROM scored),
levels AS (
    SELECT candidates.*, count(y_true) AS n, count(*) FILTER (y_true = 1) AS frauds,
           sum(monto) AS amount, sum(y_true * monto) AS fraud_amount, sum(earnings) AS earnings
    FROM candidates LEFT JOIN (SELECT *, y_score AS threshold FROM scored) USING (run_id, epoch, threshold)
    GROUP BY ALL
)
SELECT run_id, epoch, threshold, coalesce(sum(n) OVER approved, 0)::BIGINT AS n_approved,
       (sum(frauds) OVER rejected)::BIGINT AS tp, (sum(n - frauds) OVER rejected)::BIGINT AS fp,
       coalesce(sum(amount) OVER approved, 0) AS approved_amount,
       coalesce(sum(fraud_amount) OVER approved, 0) AS fraud_approved_amount,
       coalesce(sum(earnings) OVER approved, 0)::DOUBLE AS profit_total,
       -coalesce(sum(earnings) OVER rejected, 0)::DOUBLE AS uplift
FROM levels
WINDOW approved AS (PARTITION BY run_id, epoch ORDER BY threshold
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       rejected AS (PARTITION BY run_id, epoch ORDER BY threshold DESC)
