-- Per week, the ten movies whose votes rose most.
-- uses: valid_votes
WITH weekly AS (
    SELECT movie_id, date_trunc('week', rated_at)::DATE AS week, count(*) AS n, avg(rating) AS mean
    FROM valid_votes
    GROUP BY ALL
)
SELECT
    week,
    row_number() OVER (PARTITION BY week ORDER BY rise DESC, movie_id) AS rank,
    movie_id, n AS n_votes, rise, mean AS avg_rating
FROM (
    SELECT now.*, now.n - coalesce(was.n, 0) AS rise
    FROM weekly AS now
    LEFT JOIN weekly AS was ON was.movie_id = now.movie_id AND was.week = now.week - 7
)
WHERE rise > 0
QUALIFY rank <= 10
