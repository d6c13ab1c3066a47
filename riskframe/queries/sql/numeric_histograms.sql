-- uses: trimmed_values
WITH axes AS (
    SELECT column_name, log_scale, min(t) FILTER (kept) AS lo, max(t) FILTER (kept) AS hi,
           count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_trimmed
    FROM trimmed_values GROUP BY ALL HAVING lo < hi
),
counts AS (
    SELECT column_name, least(38, floor(39 * (t - lo) / (hi - lo)))::INT AS bin_no, count(*) AS n
    FROM trimmed_values JOIN axes USING (column_name) WHERE kept GROUP BY ALL
),
bins AS (SELECT *, unnest(range(39))::INT AS bin_no, (hi - lo) / 39 AS width FROM axes)
SELECT column_name, bin_no, log_scale,
       if(log_scale, 10 ** (lo + bin_no * width), lo + bin_no * width) AS bin_low,
       if(log_scale, 10 ** (lo + (bin_no + 1) * width), lo + (bin_no + 1) * width) AS bin_high,
       coalesce(n, 0) AS n_rows, n_rows / (n_kept * (bin_high - bin_low)) AS density, n_trimmed
FROM bins LEFT JOIN counts USING (column_name, bin_no)
