-- uses: split_payments, numeric_features, numeric_fit_state, rare_one_hot, calendar_flag_features
-- uses: target_encode_full, target_encode_out_of_fold
WITH scaled AS (
    SELECT payment_id, column_name, least(greatest(coalesce(x, fill_value), clip_low), clip_high) AS clipped,
           (if(column_name = 'monto', ln(1 + greatest(clipped, 0)), clipped) - centre) / spread AS y
    FROM numeric_features JOIN numeric_fit_state USING (column_name)
),
numbers AS (
    SELECT * FROM (SELECT payment_id, column_name, y FROM scaled)
    PIVOT (max(y) FOR column_name IN ('a', 'b', 'c', 'd', 'e', 'f', 'h', 'k', 'l', 'm', 'monto', 'score'))
),
products AS (
    SELECT payment_id,
           coalesce((coalesce(held.j_encoded, whole.j_encoded) - avg(held.j_encoded) OVER ())
                    / if(min(held.j_encoded) OVER () = max(held.j_encoded) OVER (), 1,
                         stddev_pop(held.j_encoded) OVER ()), 0) AS j
    FROM target_encode_full AS whole LEFT JOIN target_encode_out_of_fold AS held USING (payment_id)
)
SELECT payment_id, dataset_type, fraude, x.a, x.b, (raw.b IS NULL)::DOUBLE AS b_missing,
       x.c, (raw.c IS NULL)::DOUBLE AS c_missing, x.d, (raw.d IS NULL)::DOUBLE AS d_missing,
       x.e, x.f, g_level, x.h, products.j, x.k, x.l, x.m, (raw.m IS NULL)::DOUBLE AS m_missing,
       flags.n, flags.o, flags.p, x.monto, x.score,
       hour_of_day, day_of_week, is_weekend, hour_sin, hour_cos, day_sin, day_cos
FROM split_payments AS raw
JOIN numbers AS x USING (payment_id)
JOIN products USING (payment_id)
JOIN rare_one_hot USING (payment_id)
JOIN calendar_flag_features AS flags USING (payment_id)
