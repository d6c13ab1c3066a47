-- Every archived line split into its fields, beside the names in its file's header.
WITH split AS (
    SELECT file_name, line_no, line_text,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            IF line_text <> ''] AS fields
    FROM extract_lines
),
headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS names
    FROM split GROUP BY ALL
)
SELECT file_name, line_no, fields, names, line_no > header_no AND line_text <> '' AS is_data
FROM split JOIN headers USING (file_name)
