-- Paper tokens (punctuation removed, lower-cased, letter runs of 2 to 15) without English stop words.
WITH stops AS (
  SELECT DISTINCT lower(regexp_replace(word, '^[ \r\n\t]+|[ \r\n\t]+$', '', 'g')) AS word
  FROM stop_words WHERE lang = 'en'
), stop_list AS (
  SELECT list_concat(list(word), ['from', 'subject', 're', 'edu', 'use']) AS ws
  FROM stops WHERE word <> '' AND NOT starts_with(word, '#')
), t AS (
  SELECT paper_id,
         coalesce(list_filter(regexp_extract_all(lower(strip_accents(translate(paper_text, ',.!?', ''))), '[\p{L}_]+'),
                              lambda t: length(t) BETWEEN 2 AND 15 AND NOT starts_with(t, '_')),
                  CAST([] AS VARCHAR[])) AS tokens
  FROM papers
)
SELECT paper_id, list_filter(tokens, lambda w: NOT list_contains(stop_list.ws, w)) AS tokens FROM t, stop_list
