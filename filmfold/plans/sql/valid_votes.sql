-- Each vote of the feed once, if it is complete and its rating is from 1 to 10.
SELECT DISTINCT *, received_at > rated_at + INTERVAL 48 HOUR AS late
FROM vote_feed
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
  AND rating BETWEEN 1 AND 10
