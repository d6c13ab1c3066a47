-- uses: bundle_inputs
SELECT id AS request_id, feature, feature_value FROM bundle_inputs WHERE origin = 'request'
