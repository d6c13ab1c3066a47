SELECT count(*) AS n_rows, 18 AS n_features,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS n_duplicates,
       count(*) FILTER (fraude = 1) AS n_frauds, avg(fraude) AS prevalence,
       min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM payments
