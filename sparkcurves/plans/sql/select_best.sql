WITH candidates AS (
    SELECT *, list_position(['quadratic', 'regression_spline', 'smoothing_spline', 'local'], model)
                  AS place,
           isfinite(mse) AND place IS NOT NULL AS counts
    FROM trial_scores
)
SELECT study_id, rep, count(DISTINCT model) FILTER (counts) AS n_models,
       first(model ORDER BY mse, place) FILTER (counts) AS best_model,
       min(mse) FILTER (counts) AS best_mse
FROM candidates
GROUP BY study_id, rep
