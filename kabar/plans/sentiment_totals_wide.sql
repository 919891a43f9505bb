-- The three class totals as one row.
SELECT count(*) FILTER (WHERE sentiment = 'negatif') AS negatif,
       count(*) FILTER (WHERE sentiment = 'netral') AS netral,
       count(*) FILTER (WHERE sentiment = 'positif') AS positif
FROM post_archive
