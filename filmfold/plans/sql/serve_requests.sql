-- A receipt for every request of the three kinds.
-- uses: search_summary, recommend_batch, predict_batch
SELECT
    kind, request_id,
    CASE WHEN n_results IS NULL THEN 'rejected' WHEN n_results = 0 THEN 'empty'
         ELSE 'answered' END AS status,
    n_results, answer
FROM (
    SELECT
        'search' AS kind, request_id, n_matches AS n_results,
        CASE outcome WHEN 'none' THEN 'No Movies Found with That Name!'
                     WHEN 'one' THEN 'Movie Found!' ELSE 'Multiple Movies Found' END AS answer
    FROM search_summary
    UNION ALL
    SELECT 'recommend', request_id, if(problem IS NULL, count(rank), NULL), arg_min(title, rank)
    FROM recommend_request_check LEFT JOIN recommend_batch USING (request_id)
    GROUP BY request_id, problem
    UNION ALL
    SELECT 'predict', request_id, n_records, 'The Predicted Rating Is: ' || formatted
    FROM predict_batch
)
