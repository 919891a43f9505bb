-- Cumulative class totals at the end of each hourly bucket that has posts.
WITH b AS (
  SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS bucket_start,
         count(*) FILTER (WHERE sentiment = 'negatif') AS negatif,
         count(*) FILTER (WHERE sentiment = 'netral') AS netral,
         count(*) FILTER (WHERE sentiment = 'positif') AS positif
  FROM post_archive WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT bucket_start,
       CAST(sum(negatif) OVER w AS BIGINT) AS negatif,
       CAST(sum(netral) OVER w AS BIGINT) AS netral,
       CAST(sum(positif) OVER w AS BIGINT) AS positif
FROM b WINDOW w AS (ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
