-- The distinct records on which each prediction rests.
-- uses: resembling_movies
SELECT
    request_id, min(movie_id) AS first_movie_id, basis, title,
    trunc(avg_rating)::INTEGER AS whole_rating
FROM resembling_movies
GROUP BY request_id, basis, title, year_raw, genres, avg_rating
