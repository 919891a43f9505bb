-- One row: the last 20 hourly cumulative class points (oldest first, chart labels) and the top ten words.
WITH b AS (
  SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS bucket_start,
         count(*) FILTER (WHERE sentiment = 'negatif') AS negatif,
         count(*) FILTER (WHERE sentiment = 'netral') AS netral,
         count(*) FILTER (WHERE sentiment = 'positif') AS positif
  FROM post_archive WHERE created_at IS NOT NULL GROUP BY 1
), c AS (
  SELECT bucket_start,
         CAST(sum(negatif) OVER w AS BIGINT) AS negatif,
         CAST(sum(netral) OVER w AS BIGINT) AS netral,
         CAST(sum(positif) OVER w AS BIGINT) AS positif
  FROM b WINDOW w AS (ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), last AS (
  SELECT * FROM c ORDER BY bucket_start DESC LIMIT 20
), words AS (
  SELECT word, count(*) AS word_count
  FROM (SELECT unnest(string_split(clean_text, ' ')) AS word FROM post_archive)
  WHERE word <> '' GROUP BY word
), top AS (
  SELECT word, word_count, row_number() OVER (ORDER BY word_count DESC, word) AS rank FROM words
)
SELECT (SELECT coalesce(list(strftime(bucket_start, '%m/%d/%Y %H:%M:%S') ORDER BY bucket_start), []) FROM last) AS labels,
       (SELECT coalesce(list(negatif ORDER BY bucket_start), []) FROM last) AS negatif,
       (SELECT coalesce(list(netral ORDER BY bucket_start), []) FROM last) AS netral,
       (SELECT coalesce(list(positif ORDER BY bucket_start), []) FROM last) AS positif,
       (SELECT coalesce(list(word ORDER BY rank), []) FROM top WHERE rank <= 10) AS words,
       (SELECT coalesce(list(word_count ORDER BY rank), []) FROM top WHERE rank <= 10) AS counts
