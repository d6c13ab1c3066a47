SELECT payment_id, j_bucket, [(slot = j_bucket)::INT FOR slot IN range(8)] AS components
FROM (SELECT DISTINCT payment_id, ('0x' || right(md5(j), 1))::INT % 8 AS j_bucket FROM payments)
