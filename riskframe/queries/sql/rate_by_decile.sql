-- uses: decile_bins
SELECT column_name, bin_no, edges[bin_no] AS bin_low, coalesce(edges[bin_no + 1], edges[1]) AS bin_high,
       count(*) AS n_rows, avg(fraude) AS fraud_rate,
       fraud_rate > (SELECT avg(fraude) FROM payments) AS above_prevalence
FROM decile_bins GROUP BY column_name, bin_no, edges
