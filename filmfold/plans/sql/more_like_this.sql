-- For each movie, the five others closest to its year, rating and first genre.
-- uses: catalog_build
SELECT
    movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY score, rating_count DESC, similar_id) AS rank,
    similar_id, score
FROM (
    SELECT
        own.movie_id, other.movie_id AS similar_id, other.rating_count,
        5 * abs(own.year::BIGINT - other.year)
            + 10 * abs(trunc(own.avg_rating) - trunc(other.avg_rating))::BIGINT
            - if(contains(other.genres, split_part(own.genres, '|', 1)), 25, 0) AS score
    FROM catalog_build AS own JOIN catalog_build AS other ON own.movie_id <> other.movie_id
    WHERE own.year IS NOT NULL AND other.year IS NOT NULL
)
QUALIFY rank <= 5
