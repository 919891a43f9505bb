-- Occurrences of every non-empty space-separated word of the stored clean texts.
SELECT word, count(*) AS word_count
FROM (SELECT unnest(string_split(clean_text, ' ')) AS word FROM post_archive)
WHERE word <> ''
GROUP BY word
