-- Each catalog movie's votes per month, and up to the end of that month.
-- uses: catalog_build
SELECT
    movie_id, month,
    count(*) AS n_votes,
    avg(rating) AS month_avg,
    (sum(count(*)) OVER so_far)::BIGINT AS total_votes,
    sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_avg
FROM (
    SELECT *, date_trunc('month', make_timestamp(unix_time * 1000000))::DATE AS month
    FROM ratings_ingest SEMI JOIN catalog_build USING (movie_id)
    WHERE unix_time IS NOT NULL
)
GROUP BY movie_id, month
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month)
