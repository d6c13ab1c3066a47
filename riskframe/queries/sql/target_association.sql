-- uses: feature_texts
WITH observed AS (
    SELECT column_name, coalesce('=' || x, 'null') AS level, fraude, count(*) AS n
    FROM feature_texts WHERE column_name IN ('a', 'g', 'j', 'n', 'o', 'p') GROUP BY ALL
),
levels AS (
    SELECT column_name, level, sum(n) AS level_rows, count(*) OVER (PARTITION BY column_name) AS n_levels
    FROM observed GROUP BY column_name, level
),
classes AS (SELECT fraude, count(*) / sum(count(*)) OVER () AS class_share FROM payments GROUP BY fraude),
cells AS (
    SELECT *, level_rows * class_share AS expected,
           greatest(abs(coalesce(n, 0) - expected) - if(n_levels = 2, 0.5, 0), 0) AS excess
    FROM (SELECT * FROM levels, classes) LEFT JOIN observed USING (column_name, level, fraude)
)
SELECT column_name, n_levels,
       if(n_levels > 1 AND count(DISTINCT fraude) = 2, sum(excess * excess / expected), NULL) AS chi_square,
       sqrt(chi_square / sum(n)) AS cramers_v
FROM cells GROUP BY column_name, n_levels
