-- Ingest cleaning of parsed post text: RT deleted, mentions, punctuation and links to spaces, spaces collapsed.
WITH m AS (
  SELECT feed_offset, payload FROM (
    SELECT feed_offset, CASE WHEN json_valid(payload) THEN payload END AS payload FROM post_feed)
  WHERE json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.id_str') IS NOT NULL
), p AS (
  SELECT feed_offset,
         regexp_replace(nullif(coalesce(json_extract_string(payload, '$.extended_tweet.full_text'),
                                        json_extract_string(payload, '$.text')), ''),
                        '[^\x00-\x7F]', '', 'g') AS text
  FROM m
)
SELECT feed_offset,
       trim(regexp_replace(
              regexp_replace(replace(text, 'RT', ''), '@[A-Za-z0-9]+|[^0-9A-Za-z \t]|\w+://\S+', ' ', 'g'),
              '\s+', ' ', 'g'), ' ') AS clean_text
FROM p
