-- Scored grid rows per segment and verbal coherence grade.
WITH g AS (
  SELECT validation_set AS segment, CASE WHEN isnan(coherence) THEN NULL ELSE coherence END AS c FROM grid_scores
)
SELECT segment,
       CASE WHEN c >= 0.9 THEN 'probably_wrong' WHEN c >= 0.8 THEN 'unlikely' WHEN c >= 0.7 THEN 'nice'
            WHEN c >= 0.65 THEN 'best_expected' WHEN c >= 0.55 THEN 'okay' WHEN c >= 0.4 THEN 'low' ELSE 'bad' END AS grade,
       count(*) AS models
FROM g WHERE c IS NOT NULL GROUP BY ALL
