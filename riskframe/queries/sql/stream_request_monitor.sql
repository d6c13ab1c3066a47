-- uses: request_fields, request_validation
WITH requests AS (
    SELECT request_id, received_at, max(try_cast(x AS DOUBLE)) FILTER (column_name = 'monto') AS monto,
           received_at > max(try_cast(x AS TIMESTAMP)) FILTER (column_name = 'fecha') + INTERVAL 24 HOUR AS late
    FROM request_fields GROUP BY request_id, received_at
)
SELECT received_at::DATE AS received_date, count(*) AS n_requests,
       count(*) FILTER (NOT accepted) AS n_rejected, count(*) FILTER (accepted AND late) AS n_late,
       count(*) FILTER (accepted AND NOT late) AS n_on_time,
       sum(if(accepted AND NOT late, monto, 0)) AS on_time_amount
FROM requests JOIN request_validation USING (request_id)
GROUP BY ALL
