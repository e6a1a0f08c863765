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
), placed AS (
    SELECT study_id, family, avg(mse) AS mean,
           row_number() OVER (PARTITION BY study_id ORDER BY avg(mse) NULLS LAST, family) AS place
    FROM scores
    GROUP BY study_id, family
)
SELECT study_id,
       max(family) FILTER (place = 1 AND mean IS NOT NULL) AS best_family,
       max(mean) FILTER (place = 1) AS best_mean,
       max(family) FILTER (place = 2 AND mean IS NOT NULL) AS second_family,
       max(mean) FILTER (place = 2) AS second_mean
FROM placed
GROUP BY study_id
