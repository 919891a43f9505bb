-- Cleaned post text without the Indonesian stop words (case-sensitive, split on single spaces).
WITH stops AS (
  SELECT DISTINCT regexp_replace(word, '^[ \r\n\t]+|[ \r\n\t]+$', '', 'g') AS word
  FROM stop_words WHERE lang = 'id'
), stop_list AS (
  SELECT list(word) AS ws FROM stops WHERE word <> '' AND NOT starts_with(word, '#')
), m AS (
  SELECT feed_offset, payload FROM (
    SELECT feed_offset, CASE WHEN json_valid(payload) THEN payload END AS payload FROM post_feed)
  WHERE json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.id_str') IS NOT NULL
), p AS (
  SELECT feed_offset,
         trim(regexp_replace(
                regexp_replace(replace(
                  regexp_replace(nullif(coalesce(json_extract_string(payload, '$.extended_tweet.full_text'),
                                                 json_extract_string(payload, '$.text')), ''),
                                 '[^\x00-\x7F]', '', 'g'), 'RT', ''),
                  '@[A-Za-z0-9]+|[^0-9A-Za-z \t]|\w+://\S+', ' ', 'g'),
                '\s+', ' ', 'g'), ' ') AS clean_text
  FROM m
)
SELECT feed_offset,
       CASE WHEN clean_text IS NULL THEN NULL
            ELSE array_to_string(list_filter(string_split(clean_text, ' '), lambda w: NOT list_contains(stop_list.ws, w)), ' ')
       END AS clean_text
FROM p, stop_list
