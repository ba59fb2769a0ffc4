-- The days on which a movie got at least ten votes, and more than in the 28 days before.
-- uses: valid_votes
WITH busy AS (
    SELECT
        movie_id, rated_at::DATE AS day, count(*) AS n_votes,
        count(DISTINCT user_id) AS n_users, avg(rating) AS day_avg
    FROM valid_votes
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT
    movie_id, day, n_votes, n_users,
    count(*) FILTER (rated_at::DATE BETWEEN day - 28 AND day - 1) AS votes_before,
    day_avg,
    avg(rating) FILTER (rated_at::DATE <> day) AS other_avg
FROM busy JOIN valid_votes USING (movie_id)
GROUP BY movie_id, day, n_votes, n_users, day_avg
HAVING n_votes > votes_before
