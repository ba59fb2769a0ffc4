-- A receipt for every request under both sets of rules, from the catalog with all edits and votes.
-- uses: catalog_refresh as catalog_build, search_batch, recommend_batch_last_word
-- uses: predict_batch, predict_batch_all_or_first
WITH rules AS (SELECT unnest(['written', 'executed']) AS rule),
lists AS (
    SELECT 'written' AS rule, request_id, rank, movie_id FROM recommend_batch
    UNION ALL SELECT 'executed', request_id, rank, movie_id FROM recommend_batch_last_word
),
predictions AS (
    SELECT 'written' AS rule, * FROM predict_batch
    UNION ALL SELECT 'executed', * FROM predict_batch_all_or_first
)
SELECT
    rule, kind, request_id,
    CASE WHEN n_results IS NULL THEN 'rejected' WHEN n_results = 0 THEN 'empty'
         ELSE 'answered' END AS status,
    n_results, answer, movie_id, rating
FROM (
    SELECT
        rule, 'search' AS kind, request_id, count(movie_id) AS n_results,
        CASE n_results WHEN 0 THEN 'No Movies Found with That Name!'
                       WHEN 1 THEN 'Movie Found!' ELSE 'Multiple Movies Found' END AS answer,
        min(movie_id) AS movie_id, arg_min(avg_rating, movie_id) AS rating
    FROM (FROM rules, search_requests) LEFT JOIN search_batch USING (request_id)
    GROUP BY rule, request_id
    UNION ALL
    SELECT
        rule, 'recommend', request_id, if(problem IS NULL, count(rank), NULL),
        arg_min(title, rank), arg_min(movie_id, rank), arg_min(avg_rating, rank)
    FROM (FROM rules, recommend_request_check)
    LEFT JOIN lists USING (rule, request_id) LEFT JOIN catalog_build USING (movie_id)
    GROUP BY rule, request_id, problem
    UNION ALL
    SELECT
        rule, 'predict', request_id, n_records, 'The Predicted Rating Is: ' || formatted,
        NULL, predicted_rating
    FROM predictions
)
