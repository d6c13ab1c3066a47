-- uses: trimmed_values
WITH counts AS (
    SELECT column_name, fraude, least(38, floor(39 * (t - t_low) / (t_high - t_low)))::INT AS bin_no,
           count(*) AS n
    FROM trimmed_values WHERE kept AND t_low < t_high GROUP BY ALL
),
bins AS (
    SELECT * FROM (SELECT DISTINCT column_name, log_scale, t_low AS lo, (t_high - t_low) / 39 AS width
                   FROM trimmed_values WHERE t_low < t_high),
                  (SELECT unnest(range(2)) AS fraude), (SELECT unnest(range(39))::INT AS bin_no)
)
SELECT column_name, fraude, bin_no, log_scale,
       if(log_scale, 10 ** (lo + bin_no * width), lo + bin_no * width) AS bin_low,
       if(log_scale, 10 ** (lo + (bin_no + 1) * width), lo + (bin_no + 1) * width) AS bin_high,
       coalesce(n, 0) AS n_rows,
       n_rows / (sum(n) OVER (PARTITION BY column_name, fraude) * (bin_high - bin_low)) AS density
FROM bins LEFT JOIN counts USING (column_name, fraude, bin_no)
