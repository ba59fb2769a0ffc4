-- Each request's best movie as a result row.
-- uses: request_scores
SELECT request_id, title, year_raw AS year, genres AS genre, avg_rating::VARCHAR AS rating
FROM request_scores
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score, movie_id) = 1
