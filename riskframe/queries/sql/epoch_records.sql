-- The record of every epoch in every readable history.
SELECT run_id, entry.key AS epoch, entry.value AS record
FROM (SELECT run_id, if(json_valid(history_json), history_json, '{}')::JSON AS history FROM run_histories),
     json_each(history) AS entry
WHERE json_type(history) = 'OBJECT'
