-- Ten most frequent clean-text words per sentiment class, ties broken by word.
WITH words AS (
  SELECT sentiment, unnest(string_split(clean_text, ' ')) AS word
  FROM post_archive WHERE sentiment IS NOT NULL
), counted AS (
  SELECT sentiment, word, count(*) AS word_count FROM words WHERE word <> '' GROUP BY sentiment, word
), ranked AS (
  SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY word_count DESC, word) AS INTEGER) AS rank,
         word, word_count
  FROM counted
)
SELECT * FROM ranked WHERE rank <= 10
