-- All-time stored posts per non-null sentiment class (the final streaming state).
SELECT sentiment, count(*) AS posts FROM post_archive WHERE sentiment IS NOT NULL GROUP BY sentiment
