WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, epoch, split) AS n,
           row_number() OVER (PARTITION BY run_id, epoch, split ORDER BY y_score DESC, payment_id) AS place
    FROM run_scores
),
cut AS (
    SELECT *, greatest(round_even(n * k_percent / 100, 0), 1)::BIGINT AS n_top
    FROM ranked, (SELECT unnest([0.5, 1, 2, 5, 10])::DOUBLE AS k_percent)
)
SELECT run_id, epoch, split, k_percent, n_top,
       count(*) FILTER (place <= n_top AND y_true = 1) AS n_top_frauds,
       n_top_frauds / n_top AS precision_at_k, n_top_frauds / greatest(sum(y_true), 1) AS recall_at_k,
       precision_at_k / nullif(avg(y_true), 0) AS lift_at_k
FROM cut GROUP BY run_id, epoch, split, k_percent, n_top
