-- The catalog with the feed's votes counted in.
-- uses: unique_movies, merged_stats
SELECT * FROM unique_movies JOIN merged_stats USING (movie_id)
