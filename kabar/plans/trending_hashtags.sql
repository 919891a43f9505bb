WITH messages AS (
  SELECT feed_offset, try_cast(payload AS JSON) AS m FROM post_feed
), posts AS (
  SELECT feed_offset, m->>'id_str' AS post_id,
         try_strptime(m->>'created_at', '%a %b %d %H:%M:%S %z %Y') AS created_at,
         coalesce(m->'extended_tweet'->>'full_text', m->>'text') AS text
  FROM messages
  WHERE m->>'id_str' IS NOT NULL AND try_strptime(m->'user'->>'created_at', '%a %b %d %H:%M:%S %z %Y') IS NOT NULL
), once AS (
  SELECT post_id, arg_min(created_at, feed_offset) AS created_at, arg_min(text, feed_offset) AS text
  FROM posts WHERE created_at IS NOT NULL AND text <> '' GROUP BY post_id
), daily AS (
  SELECT CAST(created_at AS DATE) AS day, tag, count(*) AS posts
  FROM (SELECT created_at, unnest(list_distinct(regexp_extract_all(lower(text), '#([\p{L}\p{Nd}_]+)', 1))) AS tag FROM once)
  GROUP BY ALL
), risen AS (
  SELECT d.day, d.tag, d.posts, d.posts - coalesce(e.posts, 0) AS rise
  FROM daily d LEFT JOIN daily e ON e.tag = d.tag AND e.day = d.day - 1
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, posts DESC, tag) AS INTEGER) AS rank, tag, posts, rise
FROM risen QUALIFY rank <= 10
