-- Highest-coherence grid row per segment; ties to lowest topics, alpha, beta, run_id.
WITH g AS (
  SELECT run_id, validation_set AS segment, topics,
         CASE WHEN TRY_CAST(alpha AS DOUBLE) IS NOT NULL THEN printf('%.2f', TRY_CAST(alpha AS DOUBLE)) ELSE alpha END AS alpha,
         CASE WHEN TRY_CAST(beta AS DOUBLE) IS NOT NULL THEN printf('%.2f', TRY_CAST(beta AS DOUBLE)) ELSE beta END AS beta,
         CASE WHEN isnan(coherence) THEN NULL ELSE coherence END AS coherence
  FROM grid_scores
), r AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY coherence DESC, topics, alpha, beta, run_id) AS rn
  FROM g WHERE coherence IS NOT NULL
)
SELECT segment, run_id, topics, alpha, beta, coherence FROM r WHERE rn = 1
