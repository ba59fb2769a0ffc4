-- Each movie's mean of all named users' votes, and of their latest votes.
-- uses: ratings_ingest
SELECT
    movie_id,
    count(*) AS n_votes,
    avg(rating) AS avg_all,
    count(*) FILTER (recency = 1) AS n_voters,
    avg(rating) FILTER (recency = 1) AS avg_latest
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY unix_time DESC NULLS LAST, rating DESC) AS recency
    FROM ratings_ingest
    WHERE user_id <> ''
)
GROUP BY movie_id
