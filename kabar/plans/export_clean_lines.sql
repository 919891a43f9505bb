-- Clean text (non-ASCII stripped, ingest cleaning, Indonesian stop words removed) of every accepted feed message.
WITH stops AS (
  SELECT DISTINCT regexp_replace(word, '^[ \r\n\t]+|[ \r\n\t]+$', '', 'g') AS word
  FROM stop_words WHERE lang = 'id'
), stop_list AS (
  SELECT list(word) AS ws FROM stops WHERE word <> '' AND NOT starts_with(word, '#')
), m AS (
  SELECT feed_offset, CASE WHEN ok THEN payload END AS payload, ok AND json_type(CASE WHEN ok THEN payload END) = 'OBJECT' AS ok_json
  FROM (SELECT feed_offset, payload, coalesce(json_valid(payload), false) AS ok FROM post_feed)
), f AS (
  SELECT feed_offset,
         json_extract_string(payload, '$.id_str') AS post_id,
         try_strptime(json_extract_string(payload, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created_at,
         coalesce(json_extract_string(payload, '$.extended_tweet.full_text'), json_extract_string(payload, '$.text')) AS text,
         json_type(payload, '$.user') AS user_type,
         try_strptime(json_extract_string(payload, '$.user.created_at'), '%a %b %d %H:%M:%S %z %Y') AS user_created_at
  FROM m WHERE ok_json
), accepted AS (
  SELECT feed_offset, text FROM f
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND text IS NOT NULL AND text <> ''
    AND user_type IS NOT NULL AND user_type <> 'NULL' AND user_created_at IS NOT NULL
), cleaned AS (
  SELECT trim(regexp_replace(
           regexp_replace(replace(regexp_replace(text, '[^\x00-\x7F]', '', 'g'), 'RT', ''),
                          '@[A-Za-z0-9]+|[^0-9A-Za-z \t]|\w+://\S+', ' ', 'g'),
           '\s+', ' ', 'g'), ' ') AS clean_text
  FROM accepted
)
SELECT array_to_string(list_filter(string_split(clean_text, ' '), lambda w: NOT list_contains(stop_list.ws, w)), ' ') AS value
FROM cleaned, stop_list
