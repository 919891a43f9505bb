-- Feed messages that are JSON objects with an id, parsed into post columns (times in UTC).
WITH m AS (
  SELECT feed_offset, payload FROM (
    SELECT feed_offset, CASE WHEN json_valid(payload) THEN payload END AS payload FROM post_feed)
  WHERE json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.id_str') IS NOT NULL
)
SELECT feed_offset,
       json_extract_string(payload, '$.id_str') AS post_id,
       try_strptime(json_extract_string(payload, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created_at,
       coalesce(json_extract_string(payload, '$.extended_tweet.full_text'),
                json_extract_string(payload, '$.text')) AS text,
       json_extract_string(payload, '$.user.id_str') AS user_id,
       try_strptime(json_extract_string(payload, '$.user.created_at'), '%a %b %d %H:%M:%S %z %Y') AS user_created_at,
       json_extract_string(payload, '$.user.location') AS user_location,
       json_extract_string(payload, '$.user.description') AS user_description
FROM m
