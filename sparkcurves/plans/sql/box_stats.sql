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
), boxes AS (
    SELECT study_id, family, count(*) AS n_reps, quantile_cont(mse, 0.25) AS q1,
           quantile_cont(mse, 0.5) AS median_mse, quantile_cont(mse, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM scores
    WHERE mse IS NOT NULL
    GROUP BY study_id, family
)
SELECT study_id, family, n_reps, q1, median_mse, q3,
       least(q1, min(mse) FILTER (mse >= lower_fence)) AS whisker_lo,
       greatest(q3, max(mse) FILTER (mse <= upper_fence)) AS whisker_hi,
       count(*) FILTER (mse < lower_fence OR mse > upper_fence) AS n_outliers
FROM boxes JOIN scores USING (study_id, family)
GROUP BY study_id, family, n_reps, q1, median_mse, q3
