-- Parsed post text and profile fields with every non-ASCII character deleted ('' and null give null).
WITH m AS (
  SELECT feed_offset, payload FROM (
    SELECT feed_offset, CASE WHEN json_valid(payload) THEN payload END AS payload FROM post_feed)
  WHERE json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.id_str') IS NOT NULL
), p AS (
  SELECT feed_offset,
         coalesce(json_extract_string(payload, '$.extended_tweet.full_text'),
                  json_extract_string(payload, '$.text')) AS text,
         json_extract_string(payload, '$.user.location') AS user_location,
         json_extract_string(payload, '$.user.description') AS user_description
  FROM m
)
SELECT feed_offset,
       regexp_replace(nullif(text, ''), '[^\x00-\x7F]', '', 'g') AS text,
       regexp_replace(nullif(user_location, ''), '[^\x00-\x7F]', '', 'g') AS user_location,
       regexp_replace(nullif(user_description, ''), '[^\x00-\x7F]', '', 'g') AS user_description
FROM p
