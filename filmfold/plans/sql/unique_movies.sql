-- The listings whose id occurs once.
-- uses: movies_ingest
SELECT * FROM movies_ingest QUALIFY count(*) OVER (PARTITION BY movie_id) = 1
