-- Paper tokens replaced by lexicon lemmas for nouns, adjectives, verbs and adverbs; other known forms dropped.
WITH t AS (
  SELECT paper_id,
         coalesce(list_filter(regexp_extract_all(lower(strip_accents(translate(paper_text, ',.!?', ''))), '[\p{L}_]+'),
                              lambda t: length(t) BETWEEN 2 AND 15 AND NOT starts_with(t, '_')),
                  CAST([] AS VARCHAR[])) AS tokens
  FROM papers
), x AS (
  SELECT paper_id, unnest(tokens) AS tok, unnest(generate_series(1, len(tokens))) AS pos FROM t
), y AS (
  SELECT x.paper_id, x.pos,
         CASE WHEN l.form IS NULL THEN x.tok WHEN l.pos IN ('NOUN', 'ADJ', 'VERB', 'ADV') THEN l.lemma END AS out
  FROM x LEFT JOIN lemma_lexicon l ON l.form = x.tok
), g AS (
  SELECT paper_id, list(out ORDER BY pos) FILTER (WHERE out IS NOT NULL) AS tokens FROM y GROUP BY paper_id
)
SELECT t.paper_id, coalesce(g.tokens, CAST([] AS VARCHAR[])) AS tokens FROM t LEFT JOIN g USING (paper_id)
