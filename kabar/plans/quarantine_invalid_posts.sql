-- Rejected feed messages with the first failed check.
WITH m AS (
  SELECT feed_offset, CASE WHEN ok THEN payload END AS payload, ok AND json_type(CASE WHEN ok THEN payload END) = 'OBJECT' AS ok_json
  FROM (SELECT feed_offset, payload, coalesce(json_valid(payload), false) AS ok FROM post_feed)
), f AS (
  SELECT feed_offset, ok_json,
         CASE WHEN ok_json THEN json_extract_string(payload, '$.id_str') END AS id_str,
         CASE WHEN ok_json THEN try_strptime(json_extract_string(payload, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') END AS created_at,
         CASE WHEN ok_json THEN coalesce(json_extract_string(payload, '$.extended_tweet.full_text'),
                                         json_extract_string(payload, '$.text')) END AS text,
         CASE WHEN ok_json THEN json_type(payload, '$.user') END AS user_type,
         CASE WHEN ok_json THEN try_strptime(json_extract_string(payload, '$.user.created_at'), '%a %b %d %H:%M:%S %z %Y') END AS user_created_at
  FROM m
), r AS (
  SELECT feed_offset,
         CASE WHEN NOT ok_json THEN 'bad_json'
              WHEN id_str IS NULL THEN 'not_a_post'
              WHEN created_at IS NULL THEN 'bad_time'
              WHEN text IS NULL OR text = '' THEN 'no_text'
              WHEN user_type IS NULL OR user_type = 'NULL' OR user_created_at IS NULL THEN 'bad_user'
         END AS reason
  FROM f
)
SELECT feed_offset, reason FROM r WHERE reason IS NOT NULL
