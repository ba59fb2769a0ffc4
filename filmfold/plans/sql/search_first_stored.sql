-- Each search request's first match as a result row.
-- uses: search_batch
SELECT request_id, title, year_raw AS year, genres AS genre, avg_rating::VARCHAR AS rating
FROM search_batch
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY movie_id) = 1
