-- uses: request_fields
WITH judged AS (
    SELECT *, try_cast(x AS DOUBLE) AS number,
           CASE WHEN NOT is_object THEN 'malformed'
                WHEN kind IS NULL THEN 'missing_key'
                WHEN kind = 'NULL' THEN
                    if(column_name IN ('b', 'c', 'd', 'f', 'g', 'l', 'm', 'o'), NULL, 'null_value')
                WHEN column_name IN ('g', 'j', 'o', 'p') THEN if(kind = 'VARCHAR', NULL, 'wrong_type')
                WHEN column_name = 'fecha' THEN
                    if(strftime(try_cast(x AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = x, NULL, 'wrong_type')
                WHEN kind NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'wrong_type'
                WHEN column_name IN ('monto', 'score', 'k') AND number < 0
                  OR column_name = 'score' AND number > 100
                  OR column_name = 'k' AND number > 1 THEN 'out_of_range' END AS reason
    FROM request_fields
)
SELECT request_id, reason IS NULL AS accepted, reason,
       if(reason <> 'malformed', column_name, NULL) AS column_name
FROM judged
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reason <> 'missing_key', nth) = 1
