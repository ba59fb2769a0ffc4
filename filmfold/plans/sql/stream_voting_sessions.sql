-- The runs of each user's on-time votes with no gap of more than 30 minutes.
-- uses: valid_votes
WITH marked AS (
    SELECT *, rated_at > lag(rated_at) OVER own + INTERVAL 30 MINUTE AS after_pause
    FROM valid_votes
    WHERE NOT late
    WINDOW own AS (PARTITION BY user_id ORDER BY rated_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM marked
)
SELECT
    user_id,
    min(rated_at) AS started_at,
    max(rated_at) AS ended_at,
    count(*) AS n_votes,
    count(DISTINCT movie_id) AS n_movies,
    avg(rating) AS avg_rating
FROM numbered
GROUP BY user_id, sitting
