-- The valid votes that were cast before the backtest's cut-off.
SELECT DISTINCT * FROM vote_feed
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 10
  AND rated_at < TIMESTAMP '2024-07-01'
