-- The distinct payments with their split by time.
SELECT DISTINCT *,
       CASE WHEN fecha >= max(fecha) OVER () - INTERVAL 7 DAY THEN 'TEST'
            WHEN fecha >= max(fecha) OVER () - INTERVAL 14 DAY THEN 'VALID'
            ELSE 'TRAIN' END AS dataset_type
FROM payments
