WITH repetitions AS (
    SELECT study_id, rep,
           min(mse) FILTER (isfinite(mse) AND model IN ('regression_spline', 'smoothing_spline'))
               AS basis_mse,
           min(mse) FILTER (isfinite(mse) AND model = 'local') AS local_mse,
           min(mse) FILTER (isfinite(mse) AND model = 'quadratic') AS polynomial_mse
    FROM trial_scores
    GROUP BY ALL
)
SELECT * FROM repetitions
