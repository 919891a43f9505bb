-- All-time occurrences of every non-empty word of the stored clean texts (the final streaming state).
SELECT word, count(*) AS word_count
FROM (SELECT unnest(string_split(clean_text, ' ')) AS word FROM post_archive)
WHERE word <> ''
GROUP BY word
