-- uses: split_payments
-- One row per distinct payment and numeric feature, nulls included.
SELECT payment_id, dataset_type, column_name, x
FROM (SELECT payment_id, dataset_type, COLUMNS('^([a-fhklm]|monto|score)$')::DOUBLE FROM split_payments)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (a, b, c, d, e, f, h, k, l, m, monto, score))
