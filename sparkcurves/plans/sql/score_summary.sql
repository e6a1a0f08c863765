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
SELECT study_id, family, count(mse) AS n_reps, avg(mse) AS mean_mse, stddev_samp(mse) AS sd_mse,
       min(mse) AS min_mse, max(mse) AS max_mse
FROM scores
GROUP BY study_id, family
