-- The five most voted movies for each start of a title, up to eight characters long.
-- uses: catalog_build
SELECT
    prefix,
    row_number() OVER (PARTITION BY prefix ORDER BY rating_count DESC, movie_id) AS rank,
    movie_id, title,
    count(*) OVER (PARTITION BY prefix) AS n_movies
FROM (
    SELECT *, left(title, n) AS prefix
    FROM catalog_build JOIN range(1, 9) AS lengths(n) ON n <= length(title)
)
QUALIFY rank <= 5
