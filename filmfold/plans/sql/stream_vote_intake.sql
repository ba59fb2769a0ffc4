-- Each vote once, with the first status that applies.
-- uses: movies_ingest
SELECT DISTINCT
    vote_id, user_id, movie_id, rating,
    CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL
             THEN 'missing_field'
         WHEN rating NOT BETWEEN 1 AND 10 THEN 'out_of_range'
         WHEN movie_id NOT IN (SELECT movie_id FROM movies_ingest) THEN 'unknown_movie'
         ELSE 'accepted' END AS status,
    received_at > rated_at + INTERVAL 48 HOUR AS late
FROM vote_feed
