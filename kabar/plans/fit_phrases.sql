-- Adjacent pairs whose phrase score (n_ab - 5) / (n_a * n_b) * V exceeds 100, per sentiment class.
WITH t AS (
  SELECT sentiment,
         coalesce(list_filter(regexp_extract_all(lower(strip_accents(clean_text)), '[\p{L}_]+'),
                              lambda t: length(t) BETWEEN 2 AND 15 AND NOT starts_with(t, '_')),
                  CAST([] AS VARCHAR[])) AS tokens
  FROM post_archive
), words AS (
  SELECT sentiment, w, count(*) AS n FROM (SELECT sentiment, unnest(tokens) AS w FROM t) GROUP BY ALL
), idx AS (
  SELECT sentiment, tokens, unnest(generate_series(1, len(tokens) - 1)) AS i FROM t WHERE len(tokens) > 1
), pairs AS (
  SELECT sentiment, tokens[i] AS w1, tokens[i + 1] AS w2, count(*) AS n FROM idx GROUP BY ALL
), v AS (
  SELECT sentiment, sum(c) AS v FROM (
    SELECT sentiment, count(*) AS c FROM words GROUP BY sentiment
    UNION ALL SELECT sentiment, count(*) FROM pairs GROUP BY sentiment) GROUP BY sentiment
), scored AS (
  SELECT p.sentiment, p.w1, p.w2, p.n AS n_pair,
         (p.n - 5)::DOUBLE / (a.n::DOUBLE * b.n::DOUBLE) * v.v::DOUBLE AS score
  FROM pairs p
  JOIN words a ON a.sentiment = p.sentiment AND a.w = p.w1
  JOIN words b ON b.sentiment = p.sentiment AND b.w = p.w2
  JOIN v ON v.sentiment = p.sentiment
)
SELECT * FROM scored WHERE score > 100
