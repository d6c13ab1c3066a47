-- uses: extract_rows, expected_columns
-- One row per data line and expected column, with the field read in every possible way.
SELECT file_name, line_no, column_name, kind, tolerance,
       list_contains(names, column_name) AS in_header,
       fields[list_position(names, column_name)] AS raw,
       CASE WHEN raw NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN raw END AS as_text,
       CASE WHEN regexp_full_match(as_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(as_text AS DOUBLE)) THEN try_cast(as_text AS DOUBLE) END AS as_number,
       CASE WHEN as_number = floor(as_number) THEN try_cast(as_text AS BIGINT) END AS as_whole,
       CASE WHEN strftime(try_cast(as_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = as_text
            THEN try_cast(as_text AS TIMESTAMP) END AS as_time
FROM extract_rows, expected_columns
WHERE is_data
