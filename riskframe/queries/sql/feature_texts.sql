-- One row per payment row and feature, with the value as text, nulls included.
SELECT fraude::BIGINT AS fraude, column_name, x
FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (a, b, c, d, e, f, g, h, j, k, l, m, n, o, p, fecha, monto, score))
