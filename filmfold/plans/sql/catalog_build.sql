-- Every uniquely listed, rated movie with its mean rating.
-- uses: unique_movies, rating_stats
SELECT movie_id, title, year_raw, year, genres, rating_count, avg_rating
FROM unique_movies JOIN rating_stats USING (movie_id)
