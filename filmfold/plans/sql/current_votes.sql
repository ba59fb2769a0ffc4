-- Each user's latest valid vote on each movie.
-- uses: valid_votes
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_votes
FROM valid_votes
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, vote_id DESC) = 1
