-- Coherence against topic count at alpha 0.01 and beta 0.91, with the gain over the previous count.
WITH g AS (
  SELECT DISTINCT run_id, validation_set AS segment, topics, coherence
  FROM (
    SELECT run_id, validation_set, topics,
           CASE WHEN TRY_CAST(alpha AS DOUBLE) IS NOT NULL THEN printf('%.2f', TRY_CAST(alpha AS DOUBLE)) ELSE alpha END AS alpha,
           CASE WHEN TRY_CAST(beta AS DOUBLE) IS NOT NULL THEN printf('%.2f', TRY_CAST(beta AS DOUBLE)) ELSE beta END AS beta,
           CASE WHEN isnan(coherence) THEN NULL ELSE coherence END AS coherence
    FROM grid_scores)
  WHERE alpha = '0.01' AND beta = '0.91' AND coherence IS NOT NULL
)
SELECT run_id, segment, topics, coherence,
       coherence - lag(coherence) OVER (PARTITION BY run_id, segment ORDER BY topics) AS gain
FROM g
