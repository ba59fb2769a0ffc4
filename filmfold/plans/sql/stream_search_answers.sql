-- The number of matches and the first of them for every logged search.
-- uses: catalog_build
SELECT
    search_id,
    count(movie_id) AS n_matches,
    CASE n_matches WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS outcome,
    min(movie_id) AS first_movie_id
FROM (SELECT DISTINCT search_id, lower(coalesce(search_text, '')) AS query FROM search_log)
LEFT JOIN catalog_build ON contains(title, query)
GROUP BY search_id
