-- The titles that contain every token of a search request.
-- uses: catalog_build
SELECT request_id, movie_id, title, contains(title, query) AS as_phrase
FROM (SELECT request_id, lower(coalesce(search_text, '')) AS query FROM search_requests)
JOIN catalog_build ON list_bool_and([contains(title, token) FOR token IN string_split(query, ' ')])
