WITH marked AS (
    SELECT j, max(fecha) OVER () - INTERVAL 14 DAY AS cutoff, fecha >= cutoff AS recent,
           min(fecha) OVER (PARTITION BY j) >= cutoff AS unseen,
           count(*) OVER (PARTITION BY j) = 1 AS alone
    FROM payments
)
SELECT count(DISTINCT j) AS n_entities, count(*) FILTER (alone) AS n_singletons,
       count(*) FILTER (recent) AS n_recent_rows, count(*) FILTER (unseen) AS n_unseen_rows,
       n_unseen_rows / nullif(n_recent_rows, 0) AS unseen_share
FROM marked
