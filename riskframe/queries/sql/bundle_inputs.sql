-- uses: request_fields, request_validation
-- The frozen features of every accepted request and of every distinct payment.
WITH raw AS (
    SELECT 'request' AS origin, request_id AS id, column_name AS input_column, x
    FROM request_fields WHERE request_id IN (SELECT request_id FROM request_validation WHERE accepted)
    UNION ALL
    SELECT 'payment', payment_id::BIGINT, column_name, x
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM payments)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (payment_id))))
),
prepared AS (
    SELECT *, least(greatest(coalesce(try_cast(x AS DOUBLE), fallback), low), high) AS clipped,
           hour(try_cast(x AS TIMESTAMP)) AS hour_no, isodow(try_cast(x AS TIMESTAMP)) - 1 AS day_no
    FROM raw JOIN bundle_features USING (input_column)
    LEFT JOIN (SELECT feature, category AS x, coded_as FROM bundle_codes) USING (feature, x)
)
SELECT origin, id, feature,
       CASE kind WHEN 'scaled' THEN (clipped - centre) / spread
                 WHEN 'log_scaled' THEN (ln(1 + greatest(clipped, 0)) - centre) / spread
                 WHEN 'missing' THEN (x IS NULL)::INT
                 WHEN 'coded' THEN coalesce(coded_as, fallback)
                 WHEN 'hour' THEN hour_no
                 WHEN 'weekday' THEN day_no
                 WHEN 'weekend' THEN (day_no >= 5)::INT
                 WHEN 'hour_sin' THEN sin(2 * pi() * hour_no / 24)
                 WHEN 'hour_cos' THEN cos(2 * pi() * hour_no / 24)
                 WHEN 'weekday_sin' THEN sin(2 * pi() * day_no / 7)
                 WHEN 'weekday_cos' THEN cos(2 * pi() * day_no / 7) END AS feature_value
FROM prepared
