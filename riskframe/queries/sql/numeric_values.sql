-- One row per payment row and non-null value of the explored numeric features.
SELECT row_no, fecha, fraude, column_name, x
FROM (SELECT row_number() OVER (ORDER BY payment_id) AS row_no, fecha, fraude,
             COLUMNS('^([b-fhklm]|monto|score)$')::DOUBLE
      FROM payments)
UNPIVOT (x FOR column_name IN (b, c, d, e, f, h, k, l, m, monto, score))
