-- uses: run_comparison, epoch_records
WITH best AS (
    SELECT model, run_id, best_epoch, record
    FROM run_comparison JOIN epoch_records USING (run_id) WHERE epoch = best_epoch
),
blocks AS (
    SELECT model, 'scalar' AS section, '' AS setting, (record->'valid') AS v, (record->'train') AS t FROM best
    UNION ALL
    SELECT model, name, '', (record->name), NULL
    FROM best, (SELECT unnest(['voting_weights', 'stacking_meta_coefficients']) AS name)
    UNION ALL
    SELECT model, name, entry.key, entry.value, json_extract(record, '/train/' || name || '/' || entry.key)
    FROM best, (SELECT unnest(['by_threshold', 'by_top_k']) AS name),
         json_each(json_extract(record, '/valid/' || name)) AS entry
),
figures AS (
    SELECT model, section, setting, entry.key AS metric,
           try_cast(json_extract(t, '/' || entry.key)::VARCHAR AS DOUBLE) AS train_value,
           try_cast(entry.value::VARCHAR AS DOUBLE) AS valid_value
    FROM blocks, json_each(v) AS entry
    WHERE json_type(v) = 'OBJECT' AND (section <> 'scalar' OR entry.type NOT IN ('OBJECT', 'ARRAY'))
)
SELECT model, run_id, best_epoch, section, setting, metric,
       if(isfinite(train_value), train_value, NULL) AS train_value,
       if(isfinite(valid_value), valid_value, NULL) AS valid_value
FROM figures JOIN best USING (model)
