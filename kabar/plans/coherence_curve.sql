-- Distinct scored grid rows numbered per run and segment by coherence ascending.
WITH g AS (
  SELECT DISTINCT run_id, validation_set AS segment, topics,
         CASE WHEN TRY_CAST(alpha AS DOUBLE) IS NOT NULL THEN printf('%.2f', TRY_CAST(alpha AS DOUBLE)) ELSE alpha END AS alpha,
         CASE WHEN TRY_CAST(beta AS DOUBLE) IS NOT NULL THEN printf('%.2f', TRY_CAST(beta AS DOUBLE)) ELSE beta END AS beta,
         CASE WHEN isnan(coherence) THEN NULL ELSE coherence END AS coherence, scored_at
  FROM grid_scores
)
SELECT run_id, segment,
       CAST(row_number() OVER (PARTITION BY run_id, segment ORDER BY coherence, topics, alpha, beta) AS INTEGER) AS position,
       topics, alpha, beta, coherence
FROM g WHERE coherence IS NOT NULL
