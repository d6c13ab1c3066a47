-- uses: split_payments
WITH bounds AS (
    SELECT dataset_type,
           (SELECT max(fecha) FROM payments) - to_days(days_from) AS starts_at,
           (SELECT max(fecha) FROM payments) - to_days(days_to) AS ends_at
    FROM (VALUES ('TRAIN', NULL, 14), ('VALID', 14, 7), ('TEST', 7, 0))
         AS parts(dataset_type, days_from, days_to)
),
sent AS (SELECT payment_id, count(*) AS copies FROM payments GROUP BY ALL)
SELECT dataset_type, starts_at, ends_at, count(payment_id) AS n_rows,
       count(*) FILTER (fraude = 1) AS n_frauds,
       coalesce(sum(copies - 1), 0)::BIGINT AS n_duplicates, avg(fraude) AS prevalence,
       ['empty', 'single_class', 'ok'][count(DISTINCT fraude) + 1] AS verdict
FROM bounds LEFT JOIN split_payments USING (dataset_type) LEFT JOIN sent USING (payment_id)
GROUP BY dataset_type, starts_at, ends_at
