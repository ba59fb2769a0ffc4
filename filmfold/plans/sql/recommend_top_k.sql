-- The ten best movies for year 2000, rating 7, genre 'music' and words 'red gear'.
-- uses: catalog_build
SELECT row_number() OVER (ORDER BY score, movie_id) AS rank, *
FROM (
    SELECT
        movie_id, title, year, genres, avg_rating,
        5 * abs(year::BIGINT - 2000) + 10 * abs(trunc(avg_rating)::BIGINT - 7)
            - if(contains(genres, 'music'), 25, 0)
            - if(contains(title, 'red'), 15, 0) - if(contains(title, 'gear'), 15, 0) AS score
    FROM catalog_build
    WHERE year IS NOT NULL
)
QUALIFY rank <= 10
