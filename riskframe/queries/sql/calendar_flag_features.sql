SELECT DISTINCT payment_id, n::DOUBLE AS n,
       (CASE o WHEN 'Y' THEN 1 WHEN 'N' THEN 0 ELSE 0.5 END)::DOUBLE AS o,
       (CASE p WHEN 'Y' THEN 1 WHEN 'N' THEN 0 ELSE 0.5 END)::DOUBLE AS p,
       hour(fecha)::DOUBLE AS hour_of_day, (isodow(fecha) - 1)::DOUBLE AS day_of_week,
       (day_of_week >= 5)::DOUBLE AS is_weekend,
       sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
       sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos
FROM payments
