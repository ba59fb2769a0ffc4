-- Ten steps of a walk from movies to their fans and back, carried along on the likes.
-- uses: likes
WITH RECURSIVE walked AS (
    SELECT 0 AS step, *, 1 / n_movies AS weight
    FROM likes, (SELECT count(DISTINCT movie_id) AS n_movies FROM likes)
    UNION ALL
    SELECT
        step + 1, user_id, movie_id, n_likers, n_liked, n_movies,
        0.15 / n_movies + 0.85 * sum(received / n_liked) OVER (PARTITION BY movie_id)
    FROM (
        SELECT *, sum(weight / n_likers) OVER (PARTITION BY user_id) AS received
        FROM walked
        WHERE step < 10
    )
)
SELECT movie_id, n_likers, any_value(weight) AS weight FROM walked WHERE step = 10 GROUP BY ALL
