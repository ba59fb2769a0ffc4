-- How many of each user's later likes are on their list from the past, and on the most voted list.
-- uses: valid_votes as all_votes, past_votes as valid_votes, recommend_for_users
WITH candidates AS (
    SELECT user_id, movie_id,
        row_number() OVER (PARTITION BY user_id ORDER BY rating_count DESC, movie_id) AS place
    FROM (FROM (SELECT DISTINCT user_id FROM recommend_for_users), catalog_build)
    ANTI JOIN valid_votes USING (user_id, movie_id)
    WHERE year IS NOT NULL
),
liked AS (
    SELECT user_id, movie_id FROM all_votes GROUP BY ALL
    HAVING last(rating ORDER BY rated_at, vote_id) >= 8
),
gains AS (
    SELECT
        user_id, count(*) AS n_targets,
        count(rank) AS n_hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain,
        count(*) FILTER (place <= 10) AS baseline_hits,
        sum(if(place <= 10, 1 / log2(place + 1), 0)) AS baseline_gain,
        list_sum([1 / log2(n + 2) FOR n IN range(least(count(*), 10))]) AS ideal
    FROM candidates JOIN liked USING (user_id, movie_id)
    LEFT JOIN recommend_for_users USING (user_id, movie_id)
    GROUP BY user_id
)
SELECT user_id, n_targets, n_hits, gain / ideal AS ndcg,
    baseline_hits, baseline_gain / ideal AS baseline_ndcg
FROM gains
