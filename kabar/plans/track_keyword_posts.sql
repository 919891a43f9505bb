-- Accepted feed posts mentioning a tracked keyword as a whole word, ignoring case.
WITH m AS (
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
  SELECT feed_offset, post_id, text FROM f
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND text IS NOT NULL AND text <> ''
    AND user_type IS NOT NULL AND user_type <> 'NULL' AND user_created_at IS NOT NULL
), words AS (
  SELECT feed_offset, post_id, unnest(list_distinct(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}]+'))) AS keyword
  FROM accepted
)
SELECT feed_offset, post_id, keyword FROM words WHERE keyword IN ('kopi', 'banjir', 'kereta')
