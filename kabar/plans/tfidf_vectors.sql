-- Smoothed, L2-normalised TF-IDF of lower-cased runs of two or more word characters per labelled post.
WITH docs AS (
  SELECT sample_id, tweet_text FROM labelled_posts WHERE tweet_text IS NOT NULL
), n AS (SELECT count(*) AS n FROM docs),
tf AS (
  SELECT sample_id, term, count(*) AS tf
  FROM (SELECT sample_id, unnest(regexp_extract_all(lower(tweet_text), '[\p{L}\p{N}_]{2,}')) AS term FROM docs)
  GROUP BY ALL
), df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (
  SELECT tf.sample_id, tf.term, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS w
  FROM tf JOIN df USING (term), n
)
SELECT sample_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY sample_id)) AS weight FROM w
