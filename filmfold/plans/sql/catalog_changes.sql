-- What edits and new votes together change in the catalog.
-- uses: catalog_build, catalog_refresh
SELECT
    movie_id,
    CASE WHEN was.title IS NULL THEN 'added'
         WHEN now.title IS NULL THEN 'removed'
         WHEN (was.title, was.year_raw, was.genres) <> (now.title, now.year_raw, now.genres)
             THEN 'relisted'
         WHEN trunc(was.avg_rating) <> trunc(now.avg_rating) THEN 'rerated' END AS change,
    was.title AS old_title,
    now.title AS new_title,
    was.avg_rating AS old_rating,
    now.avg_rating AS new_rating
FROM catalog_build AS was
FULL JOIN catalog_refresh AS now USING (movie_id)
WHERE change IS NOT NULL
