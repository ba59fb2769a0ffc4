-- The sum, count and mean of the votes per movie id.
-- uses: ratings_ingest
SELECT
    movie_id,
    sum(rating)::BIGINT AS rating_sum,
    count(*) AS rating_count,
    sum(rating)::DOUBLE / count(*) AS avg_rating
FROM ratings_ingest
GROUP BY movie_id
