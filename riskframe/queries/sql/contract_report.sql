-- uses: extract_rows, expected_columns, extract_fields, csv_typed_read
WITH headers AS (SELECT DISTINCT file_name, names FROM extract_rows),
counts AS (
    SELECT file_name, column_name, tolerance, count(*) AS n_rows,
           count(*) FILTER (as_text IS NULL) AS "nulls",
           count(*) FILTER (column_name = 'fraude' AND coalesce(as_number, 2) NOT IN (0, 1)) AS target,
           count(*) FILTER (CASE column_name WHEN 'monto' THEN as_number < 0
                                 WHEN 'score' THEN as_number NOT BETWEEN 0 AND 100
                                 WHEN 'k' THEN as_number NOT BETWEEN 0 AND 1 END) AS "range",
           count(as_text) FILTER (kind = 'time' AND as_time IS NULL) AS "timestamp",
           count(*) FILTER (kind = 'whole' AND as_number <> floor(as_number)) AS fraction
    FROM extract_fields WHERE in_header GROUP BY ALL
)
SELECT file_name, rule_name, column_name,
       if(rule_name = 'nulls' AND n_bad / n_rows <= tolerance, 'warning', 'violation') AS severity, n_bad
FROM counts UNPIVOT (n_bad FOR rule_name IN ("nulls", target, "range", "timestamp", fraction))
WHERE n_bad > 0
UNION ALL
SELECT file_name, 'missing_column', column_name, 'violation', NULL
FROM headers, expected_columns WHERE NOT list_contains(names, column_name)
UNION ALL
SELECT DISTINCT file_name, 'extra_column', name, 'warning', NULL
FROM (SELECT file_name, unnest(names) AS name FROM headers)
WHERE name NOT IN (SELECT column_name FROM expected_columns)
UNION ALL
SELECT file_name, 'duplicates', '*', 'warning', sum(copies - 1)::BIGINT
FROM (SELECT * EXCLUDE (line_no, n_unparsed), count(*) AS copies FROM csv_typed_read GROUP BY ALL)
WHERE copies > 1 GROUP BY file_name
