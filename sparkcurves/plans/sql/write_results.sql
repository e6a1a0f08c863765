SELECT unnest(['parquet', 'csv']) AS file_format, study_id, rep, model,
       CASE WHEN isfinite(mse) THEN mse END AS mse
FROM trial_scores
