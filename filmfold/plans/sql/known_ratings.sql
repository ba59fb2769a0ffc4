-- The vote figures of listed ids.
-- uses: movies_ingest, rating_stats
SELECT * FROM rating_stats SEMI JOIN movies_ingest USING (movie_id)
