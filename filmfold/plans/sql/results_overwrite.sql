-- The result table after a search, a recommendation, a search without a match and a prediction.
-- uses: recommend_top_k, example_proposals as predict_requests, predict_stored
WITH picked AS (
    SELECT 1 AS step, min(movie_id) AS movie_id FROM catalog_build WHERE contains(title, 'night')
    UNION ALL
    SELECT 2, movie_id FROM recommend_top_k WHERE rank = 1
    UNION ALL
    SELECT 3, min(movie_id) FROM catalog_build WHERE contains(title, '::')
),
answers AS (
    SELECT step, title, year_raw AS year, genres AS genre, avg_rating::VARCHAR AS rating
    FROM picked JOIN catalog_build USING (movie_id)
    UNION ALL
    SELECT 4, title, year, genre, rating FROM predict_stored WHERE request_id = 'night train'
)
SELECT step, (title IS NOT NULL)::BIGINT AS n_rows, title, year, genre, rating
FROM (VALUES (1), (2), (3), (4)) AS steps(step) LEFT JOIN answers USING (step)
