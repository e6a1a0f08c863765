WITH repetitions AS (
    SELECT study_id, rep,
           min(mse) FILTER (isfinite(mse) AND model IN ('regression_spline', 'smoothing_spline'))
               AS basis_mse,
           min(mse) FILTER (isfinite(mse) AND model = 'local') AS local_mse,
           min(mse) FILTER (isfinite(mse) AND model = 'quadratic') AS polynomial_mse
    FROM trial_scores
    GROUP BY ALL
), scores AS (
    SELECT study_id, rep, unnest(['basis', 'local', 'polynomial']) AS family,
           unnest([basis_mse, local_mse, polynomial_mse]) AS mse
    FROM repetitions
)
SELECT study_id, a.family AS family_a, b.family AS family_b, count(a.mse - b.mse) AS n_pairs,
       count(*) FILTER (a.mse < b.mse) AS wins_a, count(*) FILTER (b.mse < a.mse) AS wins_b,
       avg(a.mse - b.mse) AS mean_diff, stddev_samp(a.mse - b.mse) / sqrt(n_pairs) AS se_diff
FROM scores AS a JOIN scores AS b USING (study_id, rep)
WHERE a.family < b.family
GROUP BY study_id, a.family, b.family
