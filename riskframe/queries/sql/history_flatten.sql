-- uses: epoch_records
WITH outer_level AS (
    SELECT run_id, epoch, entry.key AS metric, entry.value AS figure, entry.type AS kind
    FROM epoch_records, json_each(record) AS entry WHERE json_type(record) = 'OBJECT'
),
inner_level AS (
    SELECT run_id, epoch, metric || '.' || entry.key, entry.value, entry.type
    FROM outer_level, json_each(figure) AS entry WHERE kind = 'OBJECT'
)
SELECT run_id, epoch, metric,
       if(isfinite(try_cast(figure AS DOUBLE)), try_cast(figure AS DOUBLE), NULL) AS metric_value
FROM (FROM outer_level UNION ALL FROM inner_level)
WHERE kind IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
