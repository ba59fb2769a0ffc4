-- The smallest movie id that each movie reaches through shared voters.
-- uses: current_votes
WITH RECURSIVE named AS (
    SELECT user_id, movie_id, movie_id AS name, true AS changed FROM current_votes
    UNION ALL
    SELECT user_id, movie_id, min(heard) OVER (PARTITION BY movie_id) AS lowest, lowest < name
    FROM (
        SELECT *, min(name) OVER (PARTITION BY user_id) AS heard
        FROM named
        QUALIFY bool_or(changed) OVER ()
    )
)
SELECT DISTINCT
    movie_id, component_id,
    count(DISTINCT movie_id) OVER (PARTITION BY component_id) AS n_movies,
    count(DISTINCT user_id) OVER (PARTITION BY component_id) AS n_users
FROM (SELECT user_id, movie_id, min(name) AS component_id FROM named GROUP BY ALL)
