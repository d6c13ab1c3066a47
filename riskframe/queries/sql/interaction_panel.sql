-- uses: decile_bins
WITH segments AS (
    SELECT * FROM (SELECT row_number() OVER (ORDER BY payment_id) AS row_no,
                          coalesce(COLUMNS('^[anop]$')::VARCHAR, 'missing')
                   FROM payments)
    UNPIVOT (segment FOR segment_column IN (a, n, o, p))
),
placed AS (SELECT * FROM segments JOIN decile_bins USING (row_no)),
cells AS (
    SELECT * EXCLUDE (edges), unnest(range(1, greatest(len(edges), 2)))::INT AS bin_no
    FROM (SELECT DISTINCT segment_column, segment, column_name, edges FROM placed)
)
SELECT segment_column, segment, column_name, bin_no, count(fraude) AS n_rows, avg(fraude) AS fraud_rate,
       1.96 * sqrt(fraud_rate * (1 - fraud_rate) / n_rows) AS margin, n_rows >= 50 AS supported
FROM cells LEFT JOIN placed USING (segment_column, segment, column_name, bin_no)
GROUP BY segment_column, segment, column_name, bin_no
