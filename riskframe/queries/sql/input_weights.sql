-- Each model input with its source variable and importance.
SELECT run_id, feature, if(weight_kind = 'coefficient', weight, NULL) AS coefficient,
       coalesce(abs(coefficient), weight) AS magnitude,
       if(contains(feature, '__'), split_part(feature, '__', 1), regexp_replace(feature, '_\d+$', ''))
           AS source_variable
FROM run_weights
