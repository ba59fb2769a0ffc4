-- The uniquely listed movies without a vote, as prediction requests.
-- uses: unique_movies, ratings_ingest
SELECT movie_id AS request_id, title, replace(genres, '|', ' ') AS genres
FROM unique_movies ANTI JOIN ratings_ingest USING (movie_id)
