-- The catalog of the edited listings.
-- uses: edited_listings, rating_stats
SELECT movie_id, title, year_raw, year, genres, rating_count, avg_rating, edit_id
FROM edited_listings JOIN rating_stats USING (movie_id)
