-- uses: csv_typed_read, contract_report
WITH frozen AS (
    SELECT DISTINCT * EXCLUDE (file_name, line_no, n_unparsed),
           CASE WHEN fecha >= max(fecha) OVER () - INTERVAL 7 DAY THEN 'TEST'
                WHEN fecha >= max(fecha) OVER () - INTERVAL 14 DAY THEN 'VALID'
                ELSE 'TRAIN' END AS dataset_type
    FROM csv_typed_read
    WHERE file_name NOT IN (SELECT file_name FROM contract_report WHERE severity = 'violation')
)
SELECT * FROM frozen WHERE (SELECT count(DISTINCT (dataset_type, fraude)) FROM frozen) = 6
