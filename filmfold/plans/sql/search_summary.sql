-- The number of matches per search request.
-- uses: search_batch
SELECT
    request_id,
    count(movie_id) AS n_matches,
    CASE n_matches WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS outcome
FROM search_requests LEFT JOIN search_batch USING (request_id)
GROUP BY request_id
