-- The catalog of the edited listings, with the feed's votes counted in.
-- uses: edited_listings, merged_stats
SELECT * EXCLUDE (edit_id, new_votes) FROM edited_listings JOIN merged_stats USING (movie_id)
