-- Post tokens with each class's phrase pairs merged greedily from the left.
WITH docs AS (
  SELECT row_number() OVER () AS doc_id, post_id, sentiment,
         coalesce(list_filter(regexp_extract_all(lower(strip_accents(clean_text)), '[\p{L}_]+'),
                              lambda t: length(t) BETWEEN 2 AND 15 AND NOT starts_with(t, '_')),
                  CAST([] AS VARCHAR[])) AS tokens
  FROM post_archive
), bi_words AS (
  SELECT sentiment, w, count(*) AS n FROM (SELECT sentiment, unnest(tokens) AS w FROM docs) GROUP BY ALL
), bi_idx AS (
  SELECT doc_id, sentiment, tokens, unnest(generate_series(1, len(tokens))) AS i FROM docs WHERE len(tokens) > 0
), bi_pairs AS (
  SELECT sentiment, tokens[i] AS w1, tokens[i + 1] AS w2, count(*) AS n FROM bi_idx WHERE i < len(tokens) GROUP BY ALL
), bi_v AS (
  SELECT sentiment, sum(c) AS v FROM (
    SELECT sentiment, count(*) AS c FROM bi_words GROUP BY sentiment
    UNION ALL SELECT sentiment, count(*) FROM bi_pairs GROUP BY sentiment) GROUP BY sentiment
), bi_phrases AS (
  SELECT p.sentiment, p.w1, p.w2 FROM bi_pairs p
  JOIN bi_words a ON a.sentiment = p.sentiment AND a.w = p.w1
  JOIN bi_words b ON b.sentiment = p.sentiment AND b.w = p.w2
  JOIN bi_v v ON v.sentiment = p.sentiment
  WHERE (p.n - 5)::DOUBLE / (a.n::DOUBLE * b.n::DOUBLE) * v.v::DOUBLE > 100
), bi_x AS (
  SELECT x.doc_id, x.i, x.tokens[x.i] AS tok, x.tokens[x.i + 1] AS nxt, ph.w1 IS NOT NULL AS m
  FROM bi_idx x LEFT JOIN bi_phrases ph
    ON ph.sentiment = x.sentiment AND ph.w1 = x.tokens[x.i] AND ph.w2 = x.tokens[x.i + 1]
), bi_s AS (
  SELECT *, m AND ((i - coalesce(max(CASE WHEN NOT m THEN i END) OVER (
           PARTITION BY doc_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1) % 2 = 0) AS st
  FROM bi_x
), bi_o AS (
  SELECT doc_id, i,
         CASE WHEN st THEN tok || '_' || nxt
              WHEN coalesce(lag(st) OVER (PARTITION BY doc_id ORDER BY i), false) THEN NULL
              ELSE tok END AS o
  FROM bi_s
), bi_g AS (
  SELECT doc_id, list(o ORDER BY i) FILTER (WHERE o IS NOT NULL) AS tokens FROM bi_o GROUP BY doc_id
), bi AS (
  SELECT d.doc_id, d.sentiment, d.post_id, coalesce(g.tokens, CAST([] AS VARCHAR[])) AS tokens
  FROM docs d LEFT JOIN bi_g g USING (doc_id)
), tri_words AS (
  SELECT sentiment, w, count(*) AS n FROM (SELECT sentiment, unnest(tokens) AS w FROM bi) GROUP BY ALL
), tri_idx AS (
  SELECT doc_id, sentiment, tokens, unnest(generate_series(1, len(tokens))) AS i FROM bi WHERE len(tokens) > 0
), tri_pairs AS (
  SELECT sentiment, tokens[i] AS w1, tokens[i + 1] AS w2, count(*) AS n FROM tri_idx WHERE i < len(tokens) GROUP BY ALL
), tri_v AS (
  SELECT sentiment, sum(c) AS v FROM (
    SELECT sentiment, count(*) AS c FROM tri_words GROUP BY sentiment
    UNION ALL SELECT sentiment, count(*) FROM tri_pairs GROUP BY sentiment) GROUP BY sentiment
), tri_phrases AS (
  SELECT p.sentiment, p.w1, p.w2 FROM tri_pairs p
  JOIN tri_words a ON a.sentiment = p.sentiment AND a.w = p.w1
  JOIN tri_words b ON b.sentiment = p.sentiment AND b.w = p.w2
  JOIN tri_v v ON v.sentiment = p.sentiment
  WHERE (p.n - 5)::DOUBLE / (a.n::DOUBLE * b.n::DOUBLE) * v.v::DOUBLE > 100
), tri_x AS (
  SELECT x.doc_id, x.i, x.tokens[x.i] AS tok, x.tokens[x.i + 1] AS nxt, ph.w1 IS NOT NULL AS m
  FROM tri_idx x LEFT JOIN tri_phrases ph
    ON ph.sentiment = x.sentiment AND ph.w1 = x.tokens[x.i] AND ph.w2 = x.tokens[x.i + 1]
), tri_s AS (
  SELECT *, m AND ((i - coalesce(max(CASE WHEN NOT m THEN i END) OVER (
           PARTITION BY doc_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1) % 2 = 0) AS st
  FROM tri_x
), tri_o AS (
  SELECT doc_id, i,
         CASE WHEN st THEN tok || '_' || nxt
              WHEN coalesce(lag(st) OVER (PARTITION BY doc_id ORDER BY i), false) THEN NULL
              ELSE tok END AS o
  FROM tri_s
), tri_g AS (
  SELECT doc_id, list(o ORDER BY i) FILTER (WHERE o IS NOT NULL) AS tokens FROM tri_o GROUP BY doc_id
), tri AS (
  SELECT d.doc_id, d.sentiment, d.post_id, coalesce(g.tokens, CAST([] AS VARCHAR[])) AS tokens
  FROM bi d LEFT JOIN tri_g g USING (doc_id)
), segments AS (
  SELECT 'sentimen_bi_' || CASE sentiment WHEN 'positif' THEN 'pos' WHEN 'netral' THEN 'net' ELSE 'neg' END AS segment,
         doc_id, post_id, tokens FROM bi WHERE sentiment IN ('positif', 'netral', 'negatif')
  UNION ALL
  SELECT 'sentimen_tri_' || CASE sentiment WHEN 'positif' THEN 'pos' WHEN 'netral' THEN 'net' ELSE 'neg' END,
         doc_id, post_id, tokens FROM tri WHERE sentiment IN ('positif', 'netral', 'negatif')
), seg_terms AS (
  SELECT segment, doc_id, post_id, unnest(tokens) AS term FROM segments
), dictionary AS (
  SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY cf DESC, term) - 1 AS INTEGER) AS term_id,
         term, df, cf
  FROM (SELECT segment, term, count(DISTINCT doc_id) AS df, count(*) AS cf FROM seg_terms GROUP BY ALL)
)
SELECT post_id, sentiment, tokens FROM bi
