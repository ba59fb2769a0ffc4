-- The current votes of 8 or more.
-- uses: current_votes
SELECT
    user_id, movie_id,
    count(*) OVER (PARTITION BY movie_id) AS n_likers,
    count(*) OVER (PARTITION BY user_id) AS n_liked
FROM current_votes
WHERE rating >= 8
