-- Papers up to the smallest id covering at least 25, 50, 75 and 100 percent of all papers.
WITH r AS (
  SELECT paper_id, row_number() OVER (ORDER BY paper_id) AS pos, count(*) OVER () AS n FROM papers
), f AS (
  SELECT * FROM (VALUES (0.25), (0.5), (0.75), (1.0)) v(fraction)
)
SELECT CAST(f.fraction AS DOUBLE) AS fraction, r.paper_id FROM r JOIN f ON r.pos <= ceil(f.fraction * r.n)
