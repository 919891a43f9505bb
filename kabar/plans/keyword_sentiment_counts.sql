-- Posts whose lower-cased raw text has a tracked keyword as a whole word, per class.
WITH words AS (
  SELECT row_number() OVER () AS rid, sentiment,
         list_distinct(regexp_split_to_array(lower(raw_text), '[^\p{L}\p{Nd}]+')) AS ws
  FROM post_archive
), hits AS (
  SELECT rid, sentiment, unnest(ws) AS keyword FROM words
)
SELECT keyword, sentiment, count(*) AS posts
FROM hits WHERE keyword IN ('kopi', 'banjir', 'kereta')
GROUP BY keyword, sentiment
