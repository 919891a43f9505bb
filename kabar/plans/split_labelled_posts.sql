-- Number of eligible labelled posts (text present, code -1, 0 or 1); the split sizes follow a seeded hash.
SELECT 'all' AS split, count(*) AS rows FROM labelled_posts
WHERE tweet_text IS NOT NULL AND sentiment_code IN (-1, 0, 1)
