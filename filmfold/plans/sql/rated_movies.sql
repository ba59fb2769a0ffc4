-- The listings that have a vote.
-- uses: movies_ingest, rating_stats
SELECT * FROM movies_ingest SEMI JOIN rating_stats USING (movie_id)
