-- The histogram, median and standard deviation of each catalog movie's votes.
-- uses: catalog_build
SELECT
    movie_id,
    [len([vote FOR vote IN votes IF vote = bar]) FOR bar IN range(1, 11)] AS histogram,
    n_outside, median_rating, spread
FROM (
    SELECT
        movie_id,
        list(rating) AS votes,
        count(*) FILTER (rating NOT BETWEEN 1 AND 10) AS n_outside,
        median(rating::DOUBLE) AS median_rating,
        stddev_pop(rating) AS spread
    FROM ratings_ingest SEMI JOIN catalog_build USING (movie_id)
    GROUP BY movie_id
)
