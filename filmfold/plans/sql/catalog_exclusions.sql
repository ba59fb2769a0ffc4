-- The ids that the catalog drops, and why.
-- uses: catalog_build
SELECT
    movie_id,
    CASE WHEN listed.n IS NULL THEN 'unknown_movie'
         WHEN listed.n > 1 THEN 'repeated_id'
         ELSE 'unrated' END AS reason,
    coalesce(listed.n, 0) AS n_listings,
    coalesce(versions, 0) AS n_versions,
    coalesce(rating_count, 0) AS n_votes
FROM (
    SELECT movie_id, count(*) AS n, count(DISTINCT (title, year_raw, genres)) AS versions
    FROM movies_ingest
    GROUP BY movie_id
) AS listed
FULL JOIN rating_stats USING (movie_id)
WHERE movie_id NOT IN (SELECT movie_id FROM catalog_build)
