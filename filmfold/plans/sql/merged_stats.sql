-- The count and mean per movie id of the votes in both the file and the feed.
-- uses: ratings_ingest, valid_votes
SELECT
    movie_id,
    count(*) AS rating_count,
    sum(rating)::DOUBLE / count(*) AS avg_rating,
    count(vote_id) AS new_votes
FROM (
    SELECT movie_id, rating, vote_id FROM valid_votes
    UNION ALL
    SELECT movie_id, rating, NULL FROM ratings_ingest
)
GROUP BY movie_id
