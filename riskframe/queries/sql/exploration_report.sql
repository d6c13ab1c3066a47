-- uses: feature_texts, univariate_signal, psi_drift, target_correlation, tukey_outliers
-- uses: target_association
SELECT column_name AS feature, null_fraction, n_distinct, average_precision, psi, pearson,
       tukey_outliers.lift AS outlier_lift, cramers_v,
       if(feature = 'score', 'investigate', 'include') AS decision,
       CASE WHEN feature = 'score' THEN 'high' WHEN feature IN ('j', 'k', 'o') THEN 'medium'
            ELSE 'low' END AS risk
FROM (SELECT column_name, avg((x IS NULL)::INT) AS null_fraction, count(DISTINCT x) AS n_distinct
      FROM feature_texts GROUP BY ALL)
LEFT JOIN univariate_signal USING (column_name)
LEFT JOIN psi_drift USING (column_name)
LEFT JOIN target_correlation USING (column_name)
LEFT JOIN tukey_outliers USING (column_name)
LEFT JOIN target_association USING (column_name)
