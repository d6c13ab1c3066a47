-- One row per distinct request and required key, with the JSON type and text of its value.
WITH parsed AS (
    SELECT DISTINCT request_id, received_at, if(json_valid(payload), payload, '0')::JSON AS document
    FROM score_requests
),
required AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS nth
    FROM (SELECT string_split('a b c d e f g h j k l m n o p monto score fecha', ' ') AS names)
)
SELECT request_id, received_at, column_name, nth, json_type(document) = 'OBJECT' AS is_object,
       json_type(document, '$.' || column_name) AS kind,
       json_extract_string(document, '$.' || column_name) AS x
FROM parsed, required
