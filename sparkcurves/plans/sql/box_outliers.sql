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
), boxed AS (
    SELECT *, quantile_cont(mse, 0.25) OVER box AS q1, quantile_cont(mse, 0.75) OVER box AS q3
    FROM scores
    WINDOW box AS (PARTITION BY study_id, family)
)
SELECT study_id, family, rep, mse, CASE WHEN mse < q1 THEN 'low' ELSE 'high' END AS side
FROM boxed
WHERE mse < q1 - 1.5 * (q3 - q1) OR mse > q3 + 1.5 * (q3 - q1)
