-- The catalog movies of 2022 and later, as prediction requests.
-- uses: catalog_build
SELECT movie_id AS request_id, title, replace(genres, '|', ' ') AS genres, avg_rating
FROM catalog_build
WHERE year >= 2022
