-- Ten alternations between movie and user biases, carried along on the votes.
-- uses: current_votes
WITH RECURSIVE fitted AS (
    SELECT
        0 AS step, user_id, movie_id, rating, avg(rating) OVER () AS mean,
        0::DOUBLE AS movie_bias, 0::DOUBLE AS user_bias
    FROM current_votes
    UNION ALL
    SELECT
        step + 1, user_id, movie_id, rating, mean, new_bias,
        sum(rating - mean - new_bias) OVER voter / (count(*) OVER voter + 5)
    FROM (
        SELECT *, sum(rating - mean - user_bias) OVER movie / (count(*) OVER movie + 5) AS new_bias
        FROM fitted
        WHERE step < 10
        WINDOW movie AS (PARTITION BY movie_id)
    )
    WINDOW voter AS (PARTITION BY user_id)
)
SELECT
    movie_id,
    count(*) AS n_voters,
    avg(rating) AS raw_mean,
    any_value(mean + movie_bias) AS adjusted_rating
FROM fitted
WHERE step = 10
GROUP BY movie_id
