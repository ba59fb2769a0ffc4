-- Catalog rows collapsed by everything but their id and number of votes.
-- uses: catalog_build
SELECT min(movie_id) AS first_movie_id, title, year_raw, genres, avg_rating, count(*) AS n_movies
FROM catalog_build
GROUP BY ALL
