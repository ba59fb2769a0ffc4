-- Every pair of a search request and a movie whose title contains its text.
-- uses: catalog_build
SELECT request_id, movie_id, title, year_raw, genres, avg_rating
FROM search_requests JOIN catalog_build ON contains(title, lower(coalesce(search_text, '')))
