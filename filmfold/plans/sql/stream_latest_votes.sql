-- Each user's current vote on each movie.
-- uses: current_votes
SELECT user_id, movie_id, vote_id, rating, n_votes FROM current_votes
