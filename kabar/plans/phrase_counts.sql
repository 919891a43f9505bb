-- Word counts (w2 null) and adjacent-pair counts of the post tokens per sentiment class.
WITH t AS (
  SELECT sentiment,
         coalesce(list_filter(regexp_extract_all(lower(strip_accents(clean_text)), '[\p{L}_]+'),
                              lambda t: length(t) BETWEEN 2 AND 15 AND NOT starts_with(t, '_')),
                  CAST([] AS VARCHAR[])) AS tokens
  FROM post_archive
), words AS (
  SELECT sentiment, unnest(tokens) AS w1 FROM t
), idx AS (
  SELECT sentiment, tokens, unnest(generate_series(1, len(tokens) - 1)) AS i FROM t WHERE len(tokens) > 1
)
SELECT sentiment, w1, CAST(NULL AS VARCHAR) AS w2, count(*) AS n FROM words GROUP BY sentiment, w1
UNION ALL
SELECT sentiment, tokens[i] AS w1, tokens[i + 1] AS w2, count(*) AS n FROM idx GROUP BY ALL
