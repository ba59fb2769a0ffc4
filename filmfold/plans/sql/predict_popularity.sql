-- The numbers of votes among each proposal's evidence.
-- uses: resembling_movies
SELECT
    request_id,
    count(movie_id) AS n_movies,
    coalesce(avg(rating_count), 0) AS mean_votes,
    coalesce(median(rating_count), 0) AS median_votes,
    coalesce(avg(rating_count) / (SELECT avg(rating_count) FROM catalog_build), 0) AS popularity
FROM proposals LEFT JOIN resembling_movies USING (request_id)
WHERE len(tokens) <= 12
GROUP BY request_id
