-- The sets of two to four movies that at least five users, and one in 2000, all like.
-- uses: likes
WITH RECURSIVE everyone AS (SELECT count(DISTINCT user_id) AS n FROM likes),
holders AS (
    SELECT user_id, [movie_id] AS ids FROM likes
    UNION ALL
    SELECT user_id, list_append(ids, movie_id)
    FROM holders JOIN likes USING (user_id), everyone
    WHERE movie_id > ids[-1] AND len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY ids, movie_id) >= greatest(5, n / 2000)
)
SELECT
    array_to_string(ids, '::') AS movie_ids,
    len(ids)::INTEGER AS size,
    count(*) AS n_users,
    count(*) / n AS support
FROM holders, everyone
WHERE len(ids) > 1
GROUP BY ids, n
