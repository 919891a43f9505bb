-- Lower-case, accent-free letter runs of 2 to 15 characters (not starting with '_') of each clean text.
SELECT post_id, sentiment,
       coalesce(list_filter(regexp_extract_all(lower(strip_accents(clean_text)), '[\p{L}_]+'),
                            lambda t: length(t) BETWEEN 2 AND 15 AND NOT starts_with(t, '_')),
                CAST([] AS VARCHAR[])) AS tokens
FROM post_archive
