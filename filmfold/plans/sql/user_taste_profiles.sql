-- The lower medians of year and rating, and the commonest label, of each user's liked movies.
-- uses: catalog_labels, likes
WITH liked AS (
    SELECT * FROM likes JOIN catalog_labels USING (movie_id) WHERE year IS NOT NULL
),
favourite AS (
    SELECT user_id, label
    FROM (SELECT user_id, unnest(labels) AS label FROM liked)
    GROUP BY user_id, label
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, label) = 1
)
SELECT
    user_id,
    count(*) AS n_liked,
    list(year ORDER BY year)[(count(*) + 1) // 2] AS year,
    trunc(list(avg_rating ORDER BY avg_rating)[(count(*) + 1) // 2])::INTEGER AS rating,
    coalesce(any_value(label), '') AS genre
FROM liked LEFT JOIN favourite USING (user_id)
GROUP BY user_id
