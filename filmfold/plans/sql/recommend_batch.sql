-- The k best movies per usable request.
-- uses: request_scores
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY score, movie_id) AS rank,
    movie_id, title, score
FROM request_scores
QUALIFY rank <= k
