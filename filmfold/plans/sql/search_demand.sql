-- How many logged searches find each movie.
-- uses: catalog_build, logged_queries
WITH found AS (
    SELECT movie_id, query, n_searches, count(*) OVER (PARTITION BY query) AS n_matches
    FROM logged_queries JOIN catalog_build ON contains(title, query)
)
SELECT
    movie_id,
    coalesce(sum(n_searches), 0)::BIGINT AS n_found,
    coalesce(sum(n_searches) FILTER (query = title), 0)::BIGINT AS n_exact,
    coalesce(sum(n_searches) FILTER (n_matches = 1), 0)::BIGINT AS n_sole
FROM catalog_build LEFT JOIN found USING (movie_id)
GROUP BY movie_id
