-- The ten words with the highest all-time counts over the stored clean texts, ties by word.
WITH words AS (
  SELECT unnest(string_split(clean_text, ' ')) AS word FROM post_archive
), counted AS (
  SELECT word, count(*) AS word_count FROM words WHERE word <> '' GROUP BY word
)
SELECT CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT word, word_count, row_number() OVER (ORDER BY word_count DESC, word) AS rank FROM counted)
WHERE rank <= 10
