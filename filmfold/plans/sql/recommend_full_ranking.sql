-- The whole catalog scored for year 2000, rating 8, genre 'action' and words 'old night'.
-- uses: catalog_build
SELECT *, row_number() OVER (ORDER BY score, movie_id) AS rank
FROM (
    SELECT
        movie_id,
        5 * abs(year::BIGINT - 2000) AS year_term,
        10 * abs(trunc(avg_rating)::BIGINT - 8) AS rating_term,
        -25 * contains(genres, 'action')::BIGINT AS genre_term,
        -15 * (contains(title, 'old')::BIGINT + contains(title, 'night')::BIGINT) AS keyword_term,
        year_term + rating_term + genre_term + keyword_term AS score
    FROM catalog_build
    WHERE year IS NOT NULL
)
