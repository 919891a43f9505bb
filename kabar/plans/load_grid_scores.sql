-- Saved grid rows: numeric priors with two decimals, NaN coherence as null.
SELECT run_id, validation_set AS segment, topics,
       CASE WHEN TRY_CAST(alpha AS DOUBLE) IS NOT NULL THEN printf('%.2f', TRY_CAST(alpha AS DOUBLE)) ELSE alpha END AS alpha,
       CASE WHEN TRY_CAST(beta AS DOUBLE) IS NOT NULL THEN printf('%.2f', TRY_CAST(beta AS DOUBLE)) ELSE beta END AS beta,
       CASE WHEN isnan(coherence) THEN NULL ELSE coherence END AS coherence,
       scored_at
FROM grid_scores
